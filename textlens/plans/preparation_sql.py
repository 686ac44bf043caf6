"""DuckDB SQL equivalents of the queries in :mod:`textlens.plans.preparation`."""

from textlens.plans.board_data_sql import KEPT_ARCHIVE_CTES

PROJECT_COLUMNS = "SELECT article_id, answered, votes FROM petitions"

HEAD_ROWS = "SELECT * FROM petitions ORDER BY article_id LIMIT 3"

ROW_COUNT = """
SELECT count(*) AS n_all, count(*) FILTER (votes > 100 AND votes <= 200000) AS n_kept FROM petitions
"""

THRESHOLD_FLAG = (
    "SELECT article_id, answered, votes, votes > 200000 AS answer FROM petitions"
)

OUTLIER_FILTER = "SELECT * FROM petitions WHERE votes > 100 AND votes <= 200000"

GLOBAL_MEAN = f"SELECT avg(votes) AS votes_mean FROM ({OUTLIER_FILTER})"

ABOVE_MEAN_LABEL = f"""
WITH {KEPT_ARCHIVE_CTES} SELECT article_id, votes, title, votes_mean, label FROM kept
"""

STAGE_ROW_COUNTS = f"""
WITH {KEPT_ARCHIVE_CTES},
stages AS (
    SELECT 'all' AS stage, count(*) AS n FROM petitions
    UNION ALL SELECT 'no_votes', count(*) FROM petitions WHERE votes IS NULL
    UNION ALL SELECT 'too_few', count(*) FROM petitions WHERE votes <= 100
    UNION ALL SELECT 'too_many', count(*) FROM petitions WHERE votes > 200000
    UNION ALL SELECT 'kept', count(*) FROM kept
    UNION ALL SELECT 'train', count(*) FROM kept WHERE split = 'train'
    UNION ALL SELECT 'test', count(*) FROM kept WHERE split = 'test'
)
SELECT stage, n, n / nullif((SELECT count(*) FROM petitions), 0) AS share FROM stages
"""

SUMMARY_STATS = f"""
WITH staged AS (
    SELECT 'all' AS stage, * FROM petitions UNION ALL SELECT 'kept', * FROM ({OUTLIER_FILTER})
    UNION ALL BY NAME SELECT unnest(['all', 'kept']) AS stage
),
cells AS (
    SELECT stage, unnest(['article_id', 'answered', 'votes']) AS column_name,
           unnest([article_id, answered, votes]) AS value
    FROM staged
)
SELECT stage, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_value, quantile_disc(value, 0.25) AS p25,
       quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.75) AS p75, max(value) AS max_value
FROM cells
GROUP BY stage, column_name
"""

_HISTOGRAM_BODY = """
edges AS (
    SELECT bin::INT AS bin, lo + bin * (hi - lo) / 10 AS bin_low,
           lo + (bin + 1) * (hi - lo) / 10 AS bin_high
    FROM (
        SELECT unnest(range(10)) AS bin, lo - margin AS lo, hi + margin AS hi
        FROM (
            SELECT min(votes)::DOUBLE AS lo, max(votes)::DOUBLE AS hi,
                   if(min(votes) = max(votes), 0.5, 0) AS margin
            FROM counted
        )
        WHERE lo IS NOT NULL
    )
)
SELECT bin, bin_low, bin_high, count(votes) AS n
FROM edges LEFT JOIN counted ON votes >= bin_low AND (votes < bin_high OR bin = 9)
GROUP BY ALL
"""

HISTOGRAM = f"WITH counted AS (SELECT votes FROM petitions), {_HISTOGRAM_BODY}"

VOTE_HISTOGRAM = f"WITH counted AS ({OUTLIER_FILTER}), {_HISTOGRAM_BODY}"

VALUE_COUNTS = f"""
WITH {KEPT_ARCHIVE_CTES},
cells AS (
    SELECT unnest(['answered', 'label']) AS column_name, unnest([answered, label]) AS value
    FROM kept
)
SELECT column_name, value, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS rank
FROM cells
WHERE value IS NOT NULL
GROUP BY column_name, value
"""

OUTLIER_BOUND_SWEEP = """
WITH grid AS (
    SELECT lo::BIGINT AS lo, unnest([50000, 100000, 200000])::BIGINT AS hi
    FROM (SELECT unnest([0, 10, 50, 100, 500, 1000]) AS lo)
),
matched AS (
    SELECT lo, hi, votes, avg(votes) OVER (PARTITION BY lo, hi) AS votes_mean
    FROM grid LEFT JOIN petitions ON votes > lo AND votes <= hi
)
SELECT lo, hi, count(votes) AS n_kept, votes_mean,
       count(*) FILTER (votes > votes_mean) AS positives,
       positives / nullif(n_kept, 0) AS positive_share
FROM matched
GROUP BY lo, hi, votes_mean
"""

ORDERED_SPLIT = (
    f"WITH {KEPT_ARCHIVE_CTES} SELECT article_id, row_pos, split, label FROM kept"
)

CLASS_BALANCE = f"""
WITH {KEPT_ARCHIVE_CTES}
SELECT split, count(article_id) AS n_rows, count(*) FILTER (label = 1) AS positives,
       avg(label) AS positive_share, min(article_id) AS first_article_id,
       max(article_id) AS last_article_id
FROM (SELECT unnest(['train', 'test']) AS split) LEFT JOIN kept USING (split)
GROUP BY split
"""
