"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.evaluation`."""

from pricepanel.plans.features_sql import NEXT_PERIOD_FEATURES, TRAINING_FEATURES

# CTEs that recursively traverse every tree for each row of ``features``. ``reached`` holds
# the resulting leaf nodes, and ``scored`` holds the input rows with the three predicted changes.
TREE_TRAVERSAL_CTES = """
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM features),
inputs AS MATERIALIZED (
    SELECT row_id, feature, category, NULL::DOUBLE AS number
    FROM numbered UNPIVOT INCLUDE NULLS (category FOR feature IN (province, band, type_code, cond))
    UNION ALL
    SELECT row_id, feature, NULL, number
    FROM (SELECT * REPLACE (semester::DOUBLE AS semester, lag_gap::DOUBLE AS lag_gap) FROM numbered)
    UNPIVOT INCLUDE NULLS (number FOR feature IN (
        semester, lag1_log_mid, lag1_log_width, delta1, lag_gap, delta_prov))),
walk AS (
    SELECT row_id, unnest((SELECT list(node_id) FROM model_nodes WHERE is_root)) AS node_id
    FROM numbered
    UNION ALL
    SELECT row_id,
        CASE WHEN number <= threshold OR list_contains(left_values, category) THEN left_id
            WHEN number > threshold OR list_contains(right_values, category) THEN right_id
            WHEN missing_left THEN left_id ELSE right_id END
    FROM walk JOIN model_nodes USING (node_id) JOIN inputs USING (row_id, feature)
    WHERE NOT is_leaf),
reached AS (
    SELECT row_id, model_name, tree_no, leaf_value
    FROM walk JOIN model_nodes USING (node_id) WHERE is_leaf),
scored AS (
    SELECT * FROM numbered JOIN (
        SELECT row_id, sum(leaf_value) FILTER (model_name = 'q10_min') AS q10_min,
            sum(leaf_value) FILTER (model_name = 'q50_mid') AS q50_mid,
            sum(leaf_value) FILTER (model_name = 'q90_max') AS q90_max
        FROM reached GROUP BY row_id) USING (row_id))"""

ESTIMATE_COLUMNS = """
    least(exp(lag1_log_min + q10_min), exp(lag1_log_max + q90_max)) AS est_min,
    exp(lag1_log_mid + q50_mid) AS est_mid,
    greatest(exp(lag1_log_min + q10_min), exp(lag1_log_max + q90_max)) AS est_max"""

HELD_OUT_PREDICTIONS = f"""
WITH RECURSIVE features AS (SELECT * FROM ({TRAINING_FEATURES}) WHERE split <> 'train'), {TREE_TRAVERSAL_CTES}
SELECT zone_id, type_code, cond, period, province, band, split, {ESTIMATE_COLUMNS},
    exp(log_mid) AS true_mid, exp(lag1_log_mid) AS last_mid
FROM scored"""

POINT_METRICS = f"""
WITH errors AS (
    SELECT split, forecast, true_mid, estimate - true_mid AS error,
        true_mid - avg(true_mid) OVER (PARTITION BY split) AS deviation
    FROM ({HELD_OUT_PREDICTIONS})
    UNPIVOT (estimate FOR forecast IN (est_mid AS stored, last_mid AS no_change)))
SELECT split, forecast, count(*) AS n, avg(abs(error)) AS mae, avg(abs(error) / true_mid) AS mape,
    CASE WHEN count(DISTINCT true_mid) > 1 THEN 1 - sum(error ** 2) / sum(deviation ** 2) END AS r2
FROM errors GROUP BY split, forecast"""

INTERVAL_METRICS = f"""
SELECT split, period, count(*) AS n, count(*) FILTER (true_mid < est_min) AS n_below,
    count(*) FILTER (true_mid > est_max) AS n_above, (n - n_below - n_above) / n AS coverage,
    avg(est_max - est_min) AS mean_width,
    count(*) FILTER (est_mid < est_min OR est_mid > est_max) AS n_mid_outside
FROM ({HELD_OUT_PREDICTIONS}) GROUP BY GROUPING SETS ((split, period), (split))"""

ERROR_BY_SEGMENT = f"""
SELECT feature, category, count(*) AS n, avg(abs(est_mid - true_mid)) AS mae,
    avg(abs(est_mid - true_mid) / true_mid) AS mape, avg(abs(last_mid - true_mid)) AS no_change_mae,
    avg((true_mid BETWEEN est_min AND est_max)::INT) AS coverage
FROM ({HELD_OUT_PREDICTIONS}) UNPIVOT (category FOR feature IN (province, band, type_code, cond))
WHERE split = 'test' GROUP BY feature, category"""

LARGEST_MISSES = f"""
SELECT province, row_number() OVER worst_first::INT AS position, zone_id, type_code, cond, period,
    band, true_mid, est_mid, miss
FROM (SELECT *, round(abs(ln(true_mid / est_mid)), 9) AS miss FROM ({HELD_OUT_PREDICTIONS}))
WINDOW worst_first AS (
    PARTITION BY province ORDER BY miss DESC, zone_id, type_code, cond, period, band)
QUALIFY position <= 10"""

CALIBRATED_INTERVALS = f"""
WITH residuals AS MATERIALIZED (
    SELECT *, ln(true_mid / est_mid) AS residual FROM ({HELD_OUT_PREDICTIONS})),
shifts AS (
    SELECT band, count(*) AS n_val, quantile_cont(residual, 0.1) AS low_shift,
        quantile_cont(residual, 0.9) AS high_shift
    FROM residuals WHERE split = 'val' GROUP BY band)
SELECT band, n_val, count(residual) AS n_test, low_shift, high_shift,
    avg((residual BETWEEN low_shift - 1e-9 AND high_shift + 1e-9)::INT) AS calibrated_coverage,
    avg((true_mid BETWEEN est_min AND est_max)::INT) AS stored_coverage
FROM shifts LEFT JOIN (SELECT * FROM residuals WHERE split = 'test') USING (band)
GROUP BY band, n_val, low_shift, high_shift"""

STAGED_VALIDATION_LOSS = f"""
WITH RECURSIVE features AS (SELECT * FROM ({TRAINING_FEATURES}) WHERE split = 'val'), {TREE_TRAVERSAL_CTES},
errors AS (
    SELECT model_name, tree_no,
        CASE model_name WHEN 'q10_min' THEN 0.1 WHEN 'q50_mid' THEN 0.5 ELSE 0.9 END AS q,
        CASE model_name WHEN 'q10_min' THEN log_min - lag1_log_min
            WHEN 'q50_mid' THEN log_mid - lag1_log_mid ELSE log_max - lag1_log_max END
        - sum(leaf_value) OVER (PARTITION BY row_id, model_name ORDER BY tree_no) AS e
    FROM reached JOIN numbered USING (row_id))
SELECT model_name, tree_no, count(e) AS n,
    avg(CASE WHEN e >= 0 THEN q * e ELSE (q - 1) * e END) AS val_loss
FROM (SELECT DISTINCT model_name, tree_no FROM model_nodes)
LEFT JOIN errors USING (model_name, tree_no) GROUP BY model_name, tree_no"""

MODEL_SUMMARY = f"""
WITH RECURSIVE features AS ({NEXT_PERIOD_FEATURES}), {TREE_TRAVERSAL_CTES},
sizes AS (
    SELECT model_name, count(*) FILTER (is_root) AS n_trees, count(*) FILTER (is_leaf) AS n_leaves
    FROM model_nodes GROUP BY model_name),
settings(model_name, quantile, anchor) AS (
    VALUES ('q10_min', 0.1::DOUBLE, 'lag1_log_min'), ('q50_mid', 0.5, 'lag1_log_mid'),
        ('q90_max', 0.9, 'lag1_log_max')),
changes AS (SELECT model_name, sum(leaf_value) AS change FROM reached GROUP BY model_name, row_id)
SELECT model_name, n_trees, n_leaves, quantile, anchor, 4 AS max_lag_gap,
    min(change) AS min_change, avg(change) AS mean_change, max(change) AS max_change
FROM sizes JOIN settings USING (model_name) LEFT JOIN changes USING (model_name) GROUP BY ALL"""
