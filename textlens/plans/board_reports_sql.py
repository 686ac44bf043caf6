"""DuckDB reference queries for :mod:`textlens.plans.board_reports`."""

from textlens.plans.board_data_sql import LATEST_SNAPSHOTS_CTE

ANSWER_BACKLOG = """
SELECT category, count(*) AS n_petitions, count(*) FILTER (votes > 200000) AS n_due,
       count(*) FILTER (votes > 200000 AND answered = 1) AS n_answered,
       n_due - n_answered AS n_waiting,
       min(start_date) FILTER (votes > 200000 AND answered IS DISTINCT FROM 1) AS oldest_waiting,
       count(*) FILTER (answered = 1) - n_answered AS n_answered_not_due
FROM petitions
GROUP BY category
"""

REPEATED_TITLES = r"""
SELECT trim(regexp_replace(lower(title), '[ \t-\r]+', ' ', 'g'), ' ') AS title_key,
       count(*) AS n_posts, count(*) FILTER (votes > 100 AND votes <= 200000) AS n_kept,
       max(votes) AS max_votes, min(article_id) AS first_article_id, min(start_date) AS first_date,
       max(start_date) AS last_date, count(DISTINCT start_date) AS n_days
FROM petitions
WHERE title_key <> ''
GROUP BY title_key
HAVING n_posts > 1
"""

FLOOD_DAYS = """
WITH days AS (
    SELECT start_date, count(*) AS n_posts,
           count(*) FILTER (votes > 100 AND votes <= 200000) AS n_kept,
           count(DISTINCT title) AS n_titles
    FROM petitions
    WHERE start_date IS NOT NULL
    GROUP BY start_date
),
leaders AS (
    SELECT start_date, title AS top_title, count(*) AS n
    FROM petitions
    WHERE title IS NOT NULL
    GROUP BY start_date, title
    QUALIFY row_number() OVER (PARTITION BY start_date ORDER BY n DESC, title) = 1
),
usual AS (
    SELECT today.start_date, coalesce(sum(past.n_posts), 0) / 28 AS baseline
    FROM days today
    LEFT JOIN days past ON past.start_date BETWEEN today.start_date - 28 AND today.start_date - 1
    GROUP BY today.start_date
)
SELECT days.*, top_title, coalesce(n, 0) AS top_posts, baseline,
       n_posts > 3 * baseline AND start_date >= min(start_date) OVER () + 28 AS is_flood
FROM days LEFT JOIN leaders USING (start_date) JOIN usual USING (start_date)
"""

LABEL_REFRESH = f"""
WITH {LATEST_SNAPSHOTS_CTE},
states AS (
    SELECT article_id, petitions.article_id IS NULL AS is_new, petitions.votes AS old_votes,
           if(snapshot_id IS NULL, petitions.votes, latest.votes) AS new_votes,
           if(old_votes > 100 AND old_votes <= 200000, old_votes, NULL) AS old_kept,
           if(new_votes > 100 AND new_votes <= 200000, new_votes, NULL) AS new_kept
    FROM petitions FULL JOIN latest USING (article_id)
)
SELECT article_id, old_votes, new_votes, (old_kept > avg(old_kept) OVER ())::INT AS old_label,
       (new_kept > avg(new_kept) OVER ())::INT AS new_label,
       CASE WHEN is_new THEN 'new' WHEN old_votes = new_votes THEN 'mean' ELSE 'votes' END AS cause
FROM states
QUALIFY old_label IS DISTINCT FROM new_label
"""
