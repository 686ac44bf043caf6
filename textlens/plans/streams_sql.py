"""DuckDB SQL equivalents of the queries in :mod:`textlens.plans.streams`."""

from textlens.plans.board_data_sql import (
    CLEAN_TOKENS_CTES,
    CLOUD_CTE,
    KEPT_ARCHIVE_CTES,
    LATEST_SNAPSHOTS_CTE,
)
from textlens.plans.exports_sql import WITH_LOADED

STREAM_CSV_INGEST = f"""
{WITH_LOADED}
SELECT file_name, count(record_id) AS n_records, n_records - count(reason) AS n_valid,
       count(reason) AS n_rejected, count(kept) AS n_kept,
       coalesce(sum(kept), 0)::BIGINT AS kept_votes
FROM (SELECT DISTINCT file_name FROM petition_csv)
LEFT JOIN (
    SELECT *, if(reason IS NULL AND votes > 100 AND votes <= 200000, votes, NULL) AS kept
    FROM checked
) USING (file_name)
GROUP BY file_name
"""

STREAM_LATEST_STATE = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT article_id, snapshot_id, seen_at, answered, votes, title, first_seen_at, peak_votes,
       (kept > avg(kept) OVER ())::INT AS label
FROM (SELECT *, if(votes > 100 AND votes <= 200000, votes, NULL) AS kept FROM latest)
JOIN (
    SELECT article_id, min(seen_at) AS first_seen_at, max(votes) AS peak_votes
    FROM petition_snapshots
    GROUP BY article_id
) USING (article_id)
"""

STREAM_THRESHOLD_ALERTS = """
SELECT article_id, min(seen_at) FILTER (votes > 200000) AS crossed_at,
       first(votes ORDER BY seen_at, snapshot_id) FILTER (votes > 200000) AS votes_at_crossing,
       min(seen_at) FILTER (answered = 1) AS answered_at,
       (epoch_us(answered_at) - epoch_us(crossed_at)) // 1000000 AS wait_seconds
FROM petition_snapshots
GROUP BY article_id
HAVING max(votes) > 200000
"""

STREAM_TITLE_FLOODS = """
WITH posts AS (
    SELECT DISTINCT title, start_date, article_id FROM petition_snapshots
    WHERE start_date IS NOT NULL AND title <> ''
),
days AS (
    SELECT title, start_date,
           count(*) FILTER (gap > 3) OVER (PARTITION BY title ORDER BY start_date) AS run
    FROM (
        SELECT *, start_date - lag(start_date) OVER (PARTITION BY title ORDER BY start_date) AS gap
        FROM (SELECT DISTINCT title, start_date FROM posts)
    )
)
SELECT title, min(start_date) AS first_date, max(start_date) AS last_date,
       count(DISTINCT article_id) AS n_petitions, n_petitions >= 3 AS is_flood
FROM posts JOIN days USING (title, start_date)
GROUP BY title, run
"""

STREAM_TERM_WINDOWS = f"""
WITH texts AS (
    SELECT DISTINCT snapshot_id AS article_id, article_id AS petition, title,
           date_trunc('week', make_timestamp(epoch_us(seen_at)))::DATE AS week_start
    FROM petition_snapshots
    WHERE votes > 100 AND votes <= 200000
), {CLEAN_TOKENS_CTES}, {CLOUD_CTE}
SELECT week_start, token AS term, count(DISTINCT petition) AS n_petitions,
       row_number() OVER (PARTITION BY week_start ORDER BY n_petitions DESC, token)::INT AS rank
FROM cloud JOIN texts USING (article_id)
GROUP BY week_start, token
QUALIFY rank <= 200
"""

STREAM_ACCURACY_MONITOR = f"""
WITH {KEPT_ARCHIVE_CTES}
SELECT forecaster, make_timestamp(epoch_us(made_at))::DATE AS made_on, count(*) AS n_forecasts,
       count(label) FILTER (predicted IN (0, 1)) AS n_scored,
       count(*) FILTER (predicted = label) AS n_correct,
       100 * n_correct / nullif(n_scored, 0) AS accuracy_pct
FROM forecasts LEFT JOIN kept USING (article_id)
GROUP BY forecaster, made_on
"""
