"""DuckDB reference queries for :mod:`textlens.plans.exports`."""

from textlens.plans.board_data_sql import (
    CLEAN_KEPT_CTES,
    CLOUD_CTE,
    KEPT,
    PHRASES_CTES,
    VECTORS_CTES,
)

_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'

WITH_LOADED = f"""
WITH fields AS (
    SELECT *, list_transform(
        regexp_extract_all(record_text || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
    ) AS f
    FROM petition_csv
    WHERE record_no > 0
),
typed AS (
    SELECT *, if(regexp_full_match(f[1], '-?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS article_id,
           if(regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f[2] >= '0001',
              try_cast(f[2] AS DATE), NULL) AS start_date,
           f[3] AS category, try_cast(f[4] AS INT) AS answered,
           if(regexp_full_match(f[5], '-?[0-9]+'), try_cast(f[5] AS BIGINT), NULL) AS votes,
           f[6] AS title
    FROM fields
),
checked AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(record_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'quoting'
        WHEN len(f) <> 6 THEN 'field_count'
        WHEN article_id IS NULL THEN 'article_id'
        WHEN start_date IS NULL AND f[2] IS NOT NULL THEN 'start_date'
        WHEN f[4] NOT IN ('0', '1') THEN 'answered'
        WHEN votes IS NULL AND f[5] IS NOT NULL THEN 'votes'
    END AS reason
    FROM typed
),
board AS (
    SELECT article_id, start_date, category, answered, votes, title, record_id
    FROM checked
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY record_id DESC) = 1
)"""

CSV_INGEST = f"{WITH_LOADED} SELECT * FROM board"

CSV_REJECT_REPORT = f"""
{WITH_LOADED} SELECT record_id, file_name, record_no, reason FROM checked WHERE reason IS NOT NULL
"""

WORD_CLOUD = f"""
{WITH_LOADED}, {KEPT}, {CLEAN_KEPT_CTES}, {CLOUD_CTE}, {PHRASES_CTES},
counts AS (
    SELECT word1 || ' ' || word2 AS term, c12 AS n, true AS is_phrase FROM phrases
    UNION ALL
    SELECT word, n - (SELECT coalesce(sum(c12), 0) FROM phrases WHERE word1 = word)
                   - (SELECT coalesce(sum(c12), 0) FROM phrases WHERE word2 = word), false
    FROM word_counts
)
SELECT term, row_number() OVER (ORDER BY n DESC, term)::INT AS rank, n::BIGINT AS n, is_phrase,
       n / max(n) OVER () AS weight
FROM counts
WHERE n > 0
QUALIFY rank <= 200
"""

VECTOR_DIGESTS = f"""
{WITH_LOADED}, {KEPT}, {VECTORS_CTES}
SELECT article_id, split, label,
       coalesce(string_agg(term_index::VARCHAR, ',' ORDER BY term_index), '') AS term_indices,
       coalesce(sum(weight), 0) AS weight_sum, coalesce(max(weight), 0) AS weight_max
FROM kept LEFT JOIN weights USING (article_id)
GROUP BY article_id, split, label
"""
