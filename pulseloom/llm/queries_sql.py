"""Reference queries in plain DuckDB SQL that provide expected results for tests. They are not designed to scale."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""

TOP_MATCHES = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.vector, r.vector)::BIGINT AS score
    FROM vectors q JOIN vectors r ON q.vec_id <> r.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
    SELECT [a.letter, b.letter, c.letter, d.letter, e.letter] AS applied
    FROM letters a, letters b, letters c, letters d, letters e WHERE len(list_distinct(applied)) = 5
),
walked AS (
    SELECT part, array_to_string(applied, '') AS filter_order, step::INT AS step, applied[step] AS letter,
        quality, toxic, failed, contains(failed, letter) AS fails,
        len([earlier FOR earlier IN applied[:step - 1] IF contains(failed, earlier)]) = 0 AS alive
    FROM judged LEFT JOIN labels USING (doc_id), orders, range(1, 6) steps(step)
),
counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (alive AND NOT fails) AS kept,
        count(*) FILTER (alive AND fails) AS removed,
        count(*) FILTER (NOT alive AND fails) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (alive AND fails AND quality = 1) AS good_lost,
        count(*) FILTER (alive AND fails AND toxic = 1) AS toxic_lost
    FROM walked GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS "filter"
FROM counted
"""
