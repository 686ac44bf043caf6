"""DuckDB SQL equivalents of the queries in :mod:`textlens.plans.titles`."""

from textlens.plans.board_data_sql import (
    CLEAN_TOKENS_CTES,
    CLEAN_KEPT_CTES,
    CLOUD_CTE,
    KEPT_ARCHIVE_CTES,
    PHRASES_CTES,
)

_WITH_CLOUD = f"WITH {KEPT_ARCHIVE_CTES}, {CLEAN_KEPT_CTES}, {CLOUD_CTE}"

_TOKEN_POSITION = (
    "(row_number() OVER (PARTITION BY article_id ORDER BY place) - 1)::INT"
)

_SELECT_JOINED_TOKENS = """
SELECT article_id, count(token)::INT AS n_tokens,
       coalesce(string_agg(token, ' ' ORDER BY place), '') AS clean_text
FROM texts LEFT JOIN survivors USING (article_id)
GROUP BY article_id
"""

TOKENIZE = r"""
WITH pieces AS (
    SELECT article_id, text, (generate_subscripts(split, 1) - 1)::INT AS pos, unnest(split) AS token
    FROM (
        SELECT article_id, lower(coalesce(title, '')) AS text,
               string_split(regexp_replace(text, '[\t-\r]', ' ', 'g'), ' ') AS split
        FROM petitions
    )
)
SELECT article_id, pos, token
FROM pieces
QUALIFY text = '' OR pos <= max(pos) FILTER (token <> '') OVER (PARTITION BY article_id)
"""

REMOVE_STOPWORDS = f"""
WITH texts AS (SELECT * FROM petitions), {CLEAN_TOKENS_CTES}, survivors AS (SELECT * FROM clean)
SELECT article_id, coalesce(n, 0)::INT AS n_tokens, joined.n_tokens AS n_clean, clean_text
FROM ({_SELECT_JOINED_TOKENS}) joined
LEFT JOIN (SELECT article_id, count(*) AS n FROM tokens GROUP BY article_id) USING (article_id)
"""

JOIN_TOKENS = (
    f"{_WITH_CLOUD}, survivors AS (SELECT * FROM clean) {_SELECT_JOINED_TOKENS}"
)

FLATTEN_TOKENS = (
    f"{_WITH_CLOUD} SELECT article_id, {_TOKEN_POSITION} AS pos, token FROM clean"
)

TOKEN_LENGTH_FILTER = f"""
{_WITH_CLOUD}, survivors AS (SELECT * FROM clean WHERE length(token) <= 10) {_SELECT_JOINED_TOKENS}
"""

SUBSTRING_BLOCKLIST = (
    f"{_WITH_CLOUD}, survivors AS (SELECT * FROM cloud) {_SELECT_JOINED_TOKENS}"
)

CLOUD_TOKENS = (
    f"{_WITH_CLOUD} SELECT article_id, {_TOKEN_POSITION} AS pos, token FROM cloud"
)

TOP_TERMS = f"""
{_WITH_CLOUD}
SELECT term, row_number() OVER (ORDER BY n DESC, term)::INT AS rank, n, n / max(n) OVER () AS weight
FROM (SELECT token AS term, count(*) AS n FROM cloud GROUP BY token)
QUALIFY rank <= 200
"""

TOP_TERMS_BY_SEGMENT = f"""
{_WITH_CLOUD},
counts AS (
    SELECT category, date_trunc('month', start_date)::DATE AS month_start, token AS term,
           count(*) AS n
    FROM cloud JOIN kept USING (article_id)
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.category, this.month_start, this.term, (row_number() OVER segment)::INT AS rank, this.n,
       this.n / max(this.n) OVER segment AS weight, coalesce(earlier.n, 0) AS n_previous
FROM counts this
LEFT JOIN counts earlier
       ON earlier.category IS NOT DISTINCT FROM this.category AND earlier.term = this.term
      AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
WINDOW segment AS (PARTITION BY this.category, this.month_start ORDER BY this.n DESC, this.term)
QUALIFY rank <= 20
"""

CLOUD_WORD_COUNTS = f"{_WITH_CLOUD}, {PHRASES_CTES} SELECT word, n FROM word_counts"

CLOUD_COLLOCATIONS = f"{_WITH_CLOUD}, {PHRASES_CTES} SELECT * FROM phrases"

STOPWORD_HITS = f"""
{_WITH_CLOUD},
forms AS (
    SELECT list_name, lower(word) AS word, lower(word) AS token FROM stop_words
    UNION
    SELECT list_name, lower(word), lower(word) || '.' FROM stop_words WHERE list_name = 'custom'
)
SELECT list_name, word, count(article_id) AS n_tokens, count(DISTINCT article_id) AS n_petitions
FROM forms LEFT JOIN tokens USING (token)
GROUP BY list_name, word
"""

BLOCKLIST_IMPACT = f"""
{_WITH_CLOUD},
hits AS (
    SELECT fragment, token, n, count(*) OVER (PARTITION BY token) AS n_fragments
    FROM (SELECT DISTINCT fragment FROM blocked_fragments WHERE fragment <> '')
    LEFT JOIN (SELECT token, count(*) AS n FROM clean WHERE length(token) <= 10 GROUP BY token)
           ON contains(token, fragment)
)
SELECT fragment, coalesce(sum(n), 0)::BIGINT AS n_tokens, count(token) AS n_distinct,
       coalesce(sum(n) FILTER (n_fragments = 1), 0)::BIGINT AS n_sole,
       first(token ORDER BY n DESC, token) AS top_token
FROM hits
GROUP BY fragment
"""
