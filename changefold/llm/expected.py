"""DuckDB reference queries for the corpus jobs that can be expressed entirely in SQL.

The queries favour readability over speed: they compare words instead of hashes, and score every pair instead of
searching trees. They run against views of the corpus tables and are used to validate the jobs on small datasets.
"""

WORDS_OUTSIDE_REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER onwards AS passage, count(*) OVER onwards = 35 AS is_whole
    FROM words WINDOW onwards AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT row_no, place, word, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
kept AS (
    SELECT row_no, place, word FROM counted
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)),
rests AS (SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY row_no)
SELECT doc_id, len(texts.words) AS n_words, len(texts.words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (row_no)
"""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.vector, other.vector)]), 0)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
