"""Near-duplicate detection with SimHash fingerprints and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within Hamming distance r are within r // 2 in at least one of their halves. Each half is
therefore an index key: every fingerprint probes the small Hamming ball around each of its halves, and the
resulting candidates are verified on all 64 bits.

Exact duplicates share a fingerprint and are indexed once. Near duplicates can still produce an oversized bucket,
which is recursively indexed on the bits that its key leaves free, until all buckets are small. No match is
missed, and each task emits its matches as a spanning forest rather than as all pairs.
"""

from __future__ import annotations

from contextlib import ExitStack
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from changefold.functions.columns import listed
from changefold.llm.corpus import (
    ROW_KEY,
    Batches,
    map_texts,
    select_texts,
    join_doc_results,
)
from changefold.operators.graphs import connected_components, spanning_stars
from changefold.operators.relational import aggregate, union_all
from changefold.operators.skew import lookup_join, shuffle_join
from changefold.scratch import stage, staged

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
# A bucket holds the fingerprints that match ``key`` on all but the free bits, which start at bit ``open_from``.
_BUCKET_KEY = ["open_from", "key"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer: the bits set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with too few words is a single shingle, and one with no words yields zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (
        hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
    ).size:
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += hash_batch.size
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``row_key`` and ``is_first`` for each input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. ``component_id`` is the smallest id
    in a document's connected component, and ``is_first`` marks the component's representative.
    ``bucket_size`` limits the candidates per probe and has no effect on the result.

    Texts without words all have fingerprint zero and are matched like any other. Duplicate rows get identical results.
    Null ids sort last, so ``component_id`` is null only if no document in the component has an id.
    """

    def fingerprint_rows(batches: Batches) -> Batches:
        for batch in batches:
            values = [
                fingerprint(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.large_binary())
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "fingerprint": pa.array(values, pa.int64()),
                }
            )

    texts = select_texts(docs, f"{ROW_KEY} AS row_key")
    fingerprints = stage(
        map_texts(
            texts,
            fingerprint_rows,
            "row_key struct<doc_id: bigint, digest: bigint>, fingerprint bigint",
        )
    )
    first_row = "min(struct(row_key.doc_id IS NULL AS unnamed, row_key)) AS first"
    with staged(
        aggregate(fingerprints, ["fingerprint"], first_row, "count(*) AS copies")
    ) as distinct_fingerprints:
        roots = hamming_components(
            distinct_fingerprints.select("fingerprint"), max_distance, bucket_size
        )
        representatives = _get_component_representatives(distinct_fingerprints, roots)
    return lookup_join(
        fingerprints, representatives, ["fingerprint"], "left", spread_by=["row_key"]
    ).selectExpr(
        "row_key.doc_id",
        "fingerprint",
        "coalesce(first.row_key, row_key).doc_id AS component_id",
        "row_key",
        "coalesce(first.row_key, row_key) = row_key AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping a single copy of the row with the smallest id in each near-duplicate group."""
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    row_counts = aggregate(groups, ["row_key", "is_first"], "count(*) AS twins")
    duplicates = stage(row_counts.filter("NOT is_first OR twins > 1").drop("twins"))
    deduped = join_doc_results(docs, duplicates, "left_anti")
    if not (exact_duplicates := duplicates.filter("is_first")).isEmpty():
        deduped = deduped.unionByName(
            join_doc_results(docs, exact_duplicates, "left_semi").dropDuplicates(
                ["row_key"]
            )
        )
    return deduped.select("doc.*")


def hamming_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Find connected components by Hamming distance in a staged table of distinct ``fingerprint`` values.

    Returns each non-root ``node`` with the smallest fingerprint in its component as ``root``.
    """
    if not 0 <= max_distance <= 7 or bucket_size < 2:
        raise ValueError("max_distance must be from 0 to 7, and bucket_size at least 2")
    entries = fingerprints.selectExpr("fingerprint", "0 AS open_from")
    probes = entries.selectExpr("*", "fingerprint AS sought")
    forests = []
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        for width in (32, 16, 8, 4, 2, 1):
            entries = _keyed(_split_bit_segments(entries, width), "fingerprint", width)
            probes = _keyed(
                _expand_hamming_probes(
                    _split_bit_segments(probes, width), width, max_distance
                ),
                "sought",
                width,
            )
            if width == 32:
                # Matching is symmetric, so only the fingerprint with the higher key needs to probe.
                probes = probes.filter("sought <= fingerprint")
            oversized = materialize(
                aggregate(entries, _BUCKET_KEY, "count(*) AS size").filter(
                    f"size > {bucket_size}"
                )
            )
            is_last_level = oversized.isEmpty()
            small_bucket_entries = (
                entries
                if is_last_level
                else _join_on_bucket(entries, oversized, "left_anti")
            )
            index = aggregate(
                small_bucket_entries,
                _BUCKET_KEY,
                "collect_list(fingerprint) AS fetched",
            )
            # Probe keys can be skewed only if the probes come from an oversized bucket.
            is_balanced = is_last_level and width == 32
            candidates = (
                shuffle_join(probes, index, _BUCKET_KEY)
                if is_balanced
                else _join_on_bucket(probes, materialize(index), "inner")
            )
            # Materialize here, because two Python steps in one task would each keep a worker process alive.
            forests.append(
                materialize(
                    _verify_candidate_pairs(
                        candidates.filter("fetched != array(fingerprint)"), max_distance
                    )
                )
            )
            if is_last_level:
                break
            entries, probes = (
                materialize(_join_on_bucket(df, oversized, "left_semi").drop("key"))
                for df in (entries, probes)
            )
        return connected_components(union_all(forests))


def _split_bit_segments(df: DataFrame, width: int) -> DataFrame:
    """Emit each row twice, leaving one half of its free bits free and fixing the other, starting at ``segment_from``."""
    lower, upper = "open_from", f"open_from + {width}"
    halves = listed(
        f"named_struct('a', {free}, 'b', {fixed})"
        for free, fixed in ((lower, upper), (upper, lower))
    )
    other_columns = [column for column in df.columns if column != "open_from"]
    return df.selectExpr(
        *other_columns, f"inline(array({halves})) AS (open_from, segment_from)"
    )


def _expand_hamming_probes(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    """Enumerate all bit flips in the newly fixed segment that use at most half of the remaining Hamming distance."""
    flips = [
        bits
        for radius in range(max_distance // 2 + 1)
        for bits in combinations(range(width), radius)
    ]
    flip_masks = listed(f"{sum(1 << bit for bit in bits)}L" for bits in flips)
    return (
        probes.selectExpr("*", f"explode(array({flip_masks})) AS flipped")
        .filter(
            f"2 * bit_count(flipped) <= {max_distance} - bit_count(sought ^ fingerprint)"
        )
        .selectExpr(
            "fingerprint",
            "open_from",
            "sought ^ shiftleft(flipped, segment_from) AS sought",
        )
    )


def _keyed(df: DataFrame, column: str, width: int) -> DataFrame:
    return df.drop("segment_from").selectExpr(
        "*", f"{column} & ~shiftleft({(1 << width) - 1}L, open_from) AS key"
    )


def _join_on_bucket(df: DataFrame, buckets: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, buckets, _BUCKET_KEY, how, spread_by=["fingerprint"])


def _verify_candidate_pairs(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Return a spanning forest of the ``fingerprint`` and ``fetched`` pairs that are within ``max_distance``."""

    def find_matching_pairs(batch: pa.RecordBatch) -> np.ndarray:
        probes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["fetched"].value_lengths()
        )
        pairs = np.stack([probes, batch["fetched"].flatten().to_numpy()])
        return pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        ]

    def build_forest(batches: Batches) -> Batches:
        return spanning_stars(map(find_matching_pairs, batches))

    return candidates.select("fingerprint", "fetched").mapInArrow(
        build_forest, "node bigint, root bigint"
    )


def _get_component_representatives(
    fingerprints: DataFrame, roots: DataFrame
) -> DataFrame:
    """Map each ``fingerprint`` to its component's representative row, ``first``, for components with multiple rows."""
    components = roots.union(roots.selectExpr("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = shuffle_join(fingerprints, components, ["fingerprint"], "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    with (
        staged(
            duplicates.selectExpr(
                "fingerprint", "first", "coalesce(root, fingerprint) AS root"
            )
        ) as members,
        staged(aggregate(members, ["root"], "min(first) AS first")) as representatives,
    ):
        return stage(
            lookup_join(
                members.drop("first"),
                representatives,
                ["root"],
                spread_by=["fingerprint"],
            ).drop("root")
        )
