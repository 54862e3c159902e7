"""Test the trie-based encoder against a reference BPE implementation and the tokenizers library."""

import json
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from changefold.llm import bpe_lockstep
from changefold.llm.bpe import BpeCodec, bpe_decode
from changefold.llm.bpe_trie import TrieEncoder
from changefold.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER
from changefold.llm.vocabularies import vocabulary_path
from tests.llm.brute_force import reference_token_ids


def merge_by_rank(word, merges):
    tokens = [char for char in word if char != "?"]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_reference_bpe_for_random_merges(monkeypatch, seed):
    rng = random.Random(seed)
    vocab, merges = ["a", "b"], []
    while len(merges) < 25:
        pair = tuple(rng.choices(vocab, k=2))
        if "".join(pair) not in vocab and len("".join(pair)) < 7:
            merges.append(pair)
            vocab.append("".join(pair))
    words = sorted(
        {"".join(rng.choices("aaaabbb?", k=rng.randrange(14))) for _ in range(400)}
    )
    words += ["".join(rng.choices("aab", k=length)) for length in range(40)]
    encoder = TrieEncoder(
        {token: token_id for token_id, token in enumerate(vocab)}, merges
    )
    encoded = encoder.encode(words)
    assert [[vocab[token_id] for token_id in ids] for ids in encoded] == [
        merge_by_rank(word, merges) for word in words
    ]
    monkeypatch.setattr(bpe_lockstep, "_WORDS_AT_ONCE", 100)
    assert (
        bpe_lockstep.LockstepEncoder(encoder).encode(pa.array(words)).to_pylist()
        == encoded
    )


def test_shared_prefix_is_encoded_once(monkeypatch):
    encoder = TrieEncoder({"a": 0, "b": 1, "ab": 2}, [("a", "b")])
    prefixes = []
    original_last_token = encoder._last_token

    def spy_last_token(path, last_tokens):
        prefixes.append("".join(path))
        return original_last_token(path, last_tokens)

    monkeypatch.setattr(encoder, "_last_token", spy_last_token)
    assert encoder.encode(["abab", "abb", "ab"]) == [[2, 2], [2, 1], [2]]
    assert sorted(prefixes) == ["a", "ab", "aba", "abab", "abb"]


def test_subtree_traversal_visits_each_prefix_once_in_depth_first_order():
    encoder = bpe_lockstep.LockstepEncoder(
        TrieEncoder({"a": 0, "b": 1, "ab": 2}, [("a", "b")])
    )
    trie = encoder._build_trie(pa.array(["ab", "abab", "abb"]))
    assert bpe_lockstep._schedule_node_visits(trie)[trie.paths].tolist() == [
        [1, 2, 0, 0],
        [1, 2, 3, 4],
        [1, 2, 5, 0],
    ]


@pytest.mark.parametrize(
    "normalizers", [("NFC", "Lowercase"), ("NFD", "Lowercase"), ("NFC",)]
)
def test_encoding_matches_tokenizers_library_for_all_latin_1_pairs(normalizers):
    normalizer = {
        "type": "Sequence",
        "normalizers": [{"type": name} for name in normalizers],
    }
    config = json.dumps(
        json.loads(Path(vocabulary_path(WORD_TOKENIZER)).read_text())
        | {"normalizer": normalizer}
    )
    texts = [
        " ".join(chr(first) + chr(second) for second in range(256))
        for first in range(256)
    ]
    expected = Tokenizer.from_str(config).encode_batch(texts, add_special_tokens=False)
    assert BpeCodec(config).encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.createDataFrame(
        [(1, None), (2, []), (None, [0, None, -4, 10**6, 1])],
        "doc_id bigint, ids array<int>",
    )
    assert bpe_decode(df.coalesce(1), vocabulary_path(WORD_TOKENIZER)).collect() == [
        (1, ""),
        (2, ""),
        (None, '! "'),
    ]


def test_codec_memory_stays_bounded_with_many_distinct_words():
    codec = BpeCodec(Path(vocabulary_path(WORD_TOKENIZER)).read_text(encoding="utf-8"))
    rng = random.Random(0)
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    for _ in range(16):
        # Generate random words so that almost all of them are distinct.
        texts = [
            " ".join("".join(rng.choices("aeioulnrst", k=12)) for _ in range(250))
            for _ in range(100)
        ]
        ids = codec.encode(pa.array(texts))[0].as_py()
        assert ids == list(reference_token_ids(WORD_TOKENIZER, texts[0]))
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
    assert peak_bytes < 20 << 20
