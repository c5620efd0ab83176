"""DuckDB reference queries for the corpus report columns expressible in SQL. Tests compare each with its report."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

LICENSE_PHRASES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), places AS (
    SELECT doc_id, place - 1 AS word, label
    FROM (SELECT doc_id, words, unnest(words) AS opening, generate_subscripts(words, 1) AS place FROM split)
    JOIN (
        VALUES (['under', 'the', 'mit', 'license'], 'mit'), (['apache', 'license', 'version', '2'], 'apache-2'),
               (['cc', 'by', 'nc'], 'cc-by-nc')
    ) AS phrases (phrase, label) ON opening = phrase[1] AND words[place : place + len(phrase) - 1] = phrase
)
SELECT doc_id, any_value(len(words)) AS n_words, count(word) AS n_base, min(word) AS first_word,
       max(word) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

# Requires a crc32(text) UDF, since DuckDB has no built-in equivalent.
UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 10 = 0 AS held_out,
           unnest(list_append(regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), sizes AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS words FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / (total + 0.1::DOUBLE * (words + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes GROUP BY ALL
"""

EXACT_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""
