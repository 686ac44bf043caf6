"""DuckDB SQL equivalents of the queries in :mod:`textlens.plans.features`."""

from textlens.plans.board_data_sql import (
    CLEAN_TOKENS_CTES,
    KEPT_ARCHIVE_CTES,
    TERMS_CTES,
    VECTORS_CTES,
    VOCABULARIES_CTE,
)

_WITH_VECTORS = f"WITH {KEPT_ARCHIVE_CTES}, {VECTORS_CTES}"

WORD_ANALYZER = f"{_WITH_VECTORS} SELECT article_id, pos, word FROM words"

WORD_NGRAMS = f"{_WITH_VECTORS} SELECT article_id, n_words, pos, term FROM terms"

VOCABULARY_FIT = f"{_WITH_VECTORS} SELECT term, term_index, cf, df FROM vocabulary"

VOCABULARY_LISTING = f"""
{_WITH_VECTORS}
SELECT term_index, term, count(*) OVER () AS vocabulary_size FROM vocabulary ORDER BY term LIMIT 10
"""

IDF_FIT = f"{_WITH_VECTORS} SELECT term, term_index, df, n_docs, idf, idf_smooth FROM vocabulary"

COUNT_VECTORS = f"""
{_WITH_VECTORS}
SELECT article_id, coalesce(term_index, -1) AS term_index, split, term, coalesce(tf, 0) AS tf
FROM kept LEFT JOIN counts USING (article_id)
"""

TERM_TOTALS = f"{_WITH_VECTORS} SELECT term_index, term, cf AS total FROM vocabulary"

TFIDF_VECTORS = f"""
{_WITH_VECTORS}
SELECT article_id, coalesce(term_index, -1) AS term_index, split, term,
       coalesce(weight, 0) AS weight
FROM kept LEFT JOIN weights USING (article_id)
"""

TFIDF_OPTIONS = f"""
{_WITH_VECTORS}
SELECT article_id, term_index,
       plain / sum(plain) OVER petition AS weight_l1,
       smooth / sqrt(sum(smooth ** 2) OVER petition) AS weight_smooth,
       sublinear / sqrt(sum(sublinear ** 2) OVER petition) AS weight_sublinear,
       tf / sqrt(sum(tf ** 2) OVER petition) AS weight_no_idf
FROM (
    SELECT *, tf * idf AS plain, tf * idf_smooth AS smooth, (1 + ln(tf)) * idf AS sublinear
    FROM counts
)
WINDOW petition AS (PARTITION BY article_id)
"""

VOCABULARY_DRIFT = f"""
{_WITH_VECTORS}
SELECT term, train.term_index AS train_index, test.term_index AS test_index,
       train.idf AS train_idf, test.idf AS test_idf,
       CASE WHEN train.term_index = test.term_index THEN 'same_index'
            WHEN train.term_index <> test.term_index THEN 'moved'
            WHEN test.term_index IS NULL THEN 'train_only'
            ELSE 'test_only' END AS status
FROM vocabulary train FULL JOIN (SELECT * FROM vocabularies WHERE corpus = 'test') test USING (term)
"""

VOCABULARY_COVERAGE = f"""
{_WITH_VECTORS},
per_title AS (
    SELECT article_id, count(*) AS occurrences, count(term_index) AS known
    FROM terms LEFT JOIN vocabulary USING (term)
    GROUP BY article_id
)
SELECT split, date_trunc('month', start_date)::DATE AS month_start, count(*) AS n_petitions,
       count(*) FILTER (coalesce(known, 0) = 0) AS n_blank,
       coalesce(sum(occurrences), 0)::BIGINT AS n_terms, coalesce(sum(known), 0)::BIGINT AS n_known,
       n_known / nullif(n_terms, 0) AS known_share
FROM kept LEFT JOIN per_title USING (article_id)
GROUP BY split, month_start
"""

TERM_LABEL_ASSOCIATION = f"""
{_WITH_VECTORS},
train AS (SELECT * FROM kept WHERE split = 'train'),
cells AS (
    SELECT term, avg(votes) AS mean_votes, sum(label)::DOUBLE AS a, sum(1 - label)::DOUBLE AS b,
           (SELECT sum(label) FROM train) - a AS c, (SELECT sum(1 - label) FROM train) - b AS d
    FROM counts JOIN train USING (article_id)
    GROUP BY term
)
SELECT term, a::BIGINT AS positives, b::BIGINT AS negatives, mean_votes,
       a / (a + b) / (nullif(a + c, 0) / (a + b + c + d)) AS lift,
       (a + b + c + d) * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0)
           AS chi_square
FROM cells
"""

LONG_TEXT_VOCABULARY = f"""
WITH texts AS (SELECT doc_id AS article_id, text AS title FROM documents), {CLEAN_TOKENS_CTES}, {TERMS_CTES},
members AS (SELECT article_id, 'all' AS corpus FROM texts), {VOCABULARIES_CTE}
SELECT term, term_index, cf, df, idf FROM vocabularies
"""
