"""DuckDB SQL equivalents of the queries in :mod:`textlens.plans.forecasts`."""

from textlens.plans.board_data_sql import KEPT_ARCHIVE_CTES

_WITH_EVALUATED_FORECASTS = f"""
WITH {KEPT_ARCHIVE_CTES},
standing AS (
    SELECT * FROM forecasts
    WHERE predicted IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY forecaster, article_id ORDER BY made_at DESC, forecast_id DESC
    ) = 1
),
attached AS (
    SELECT *, abs(label - predicted) AS pred_diff
    FROM kept LEFT JOIN standing USING (article_id)
    WHERE split = 'test'
),
judged AS (SELECT * FROM attached WHERE forecaster IS NOT NULL),
scored AS (SELECT * FROM judged WHERE score BETWEEN 0 AND 1)"""

_CONFUSION_AGGREGATES = """
count(*) FILTER (guess = 1 AND label = 1) AS tp, count(*) FILTER (guess = 1 AND label = 0) AS fp,
count(*) FILTER (guess = 0 AND label = 1) AS fn, count(*) FILTER (guess = 0 AND label = 0) AS tn,
(tp + tn) / count(*) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
tp / nullif(tp + fn, 0) AS recall"""

ATTACH_PREDICTIONS = f"""
{_WITH_EVALUATED_FORECASTS} SELECT article_id, forecaster, title, label, predicted, pred_diff FROM attached
"""

PREDICTION_ERROR = f"""
{_WITH_EVALUATED_FORECASTS} SELECT article_id, forecaster, label, predicted, pred_diff FROM judged
"""

PREDICTION_VALUE_COUNTS = f"""
{_WITH_EVALUATED_FORECASTS}
SELECT forecaster, column_name, value, count(*) AS n_rows,
       row_number() OVER (PARTITION BY forecaster, column_name ORDER BY count(*) DESC, value)::INT
           AS rank
FROM (
    SELECT forecaster, unnest(['predicted', 'pred_diff']) AS column_name,
           unnest([predicted, pred_diff]) AS value
    FROM judged
)
GROUP BY forecaster, column_name, value
"""

HOLDOUT_ACCURACY = f"""
{_WITH_EVALUATED_FORECASTS}
SELECT forecaster, count(label) AS n_scored, count(*) FILTER (pred_diff = 0) AS n_correct,
       100 * avg(1 - pred_diff) AS accuracy_pct,
       100 * greatest(avg(label), avg(1 - label)) AS majority_pct
FROM (SELECT DISTINCT forecaster FROM forecasts) LEFT JOIN judged USING (forecaster)
GROUP BY forecaster
"""

CONFUSION_BY_CATEGORY = f"""
{_WITH_EVALUATED_FORECASTS}
SELECT forecaster, grouping(category) = 1 AS is_total, category, {_CONFUSION_AGGREGATES},
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT *, predicted AS guess FROM judged)
GROUP BY GROUPING SETS ((forecaster, category), (forecaster))
"""

ROC_AUC = f"""
{_WITH_EVALUATED_FORECASTS},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY forecaster ORDER BY score)
              + (count(*) OVER (PARTITION BY forecaster, score) - 1) / 2 AS mid_rank
    FROM scored
)
SELECT forecaster, count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS auc,
       avg((score - label) ** 2) AS brier
FROM ranked
GROUP BY forecaster
"""

DECISION_THRESHOLD_SWEEP = f"""
{_WITH_EVALUATED_FORECASTS}
SELECT forecaster, threshold_pct, {_CONFUSION_AGGREGATES}
FROM (
    SELECT *, (score > threshold_pct / 100)::INT AS guess
    FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM scored)
)
GROUP BY forecaster, threshold_pct
"""

SCORE_CALIBRATION = f"""
{_WITH_EVALUATED_FORECASTS}
SELECT forecaster, least(floor(score * 10), 9)::INT AS bin, count(*) AS n, avg(score) AS mean_score,
       avg(label) AS positive_share, avg(score - label) AS gap
FROM scored
GROUP BY forecaster, bin
"""
