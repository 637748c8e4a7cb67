"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.features`."""

from pricepanel.plans.quotations_sql import (
    PERIOD_AGES,
    SERIES_QUOTES,
    TARGET_PERIOD,
    TEMPORAL_SPLIT,
    TRAINING_INDEX,
    VALID_QUOTES,
)

COLLAPSE_DUPLICATES = f"""
SELECT zone_id, type_code, cond, period, province, band, count(*) AS n_rows,
    avg(ln(sale_min)) AS log_min, avg(ln((sale_min + sale_max) / 2)) AS log_mid,
    avg(ln(sale_max)) AS log_max, avg(ln(sale_max) - ln(sale_min)) AS log_width
FROM ({SERIES_QUOTES}) GROUP BY ALL"""

LAGGED_OBSERVATIONS = f"""
SELECT *,
    lag(log_min) OVER series AS lag1_log_min, lag(log_mid) OVER series AS lag1_log_mid,
    lag(log_max) OVER series AS lag1_log_max, lag(log_width) OVER series AS lag1_log_width,
    lag(log_mid, 2) OVER series AS lag2_log_mid,
    lag(log_mid) OVER series - lag(log_mid, 2) OVER series AS delta1,
    training_idx - lag(training_idx) OVER series AS lag_gap
FROM ({COLLAPSE_DUPLICATES}) JOIN ({TRAINING_INDEX}) USING (period)
WINDOW series AS (PARTITION BY zone_id, type_code, cond ORDER BY period, province, band)"""

LAG_FEATURES = f"""
SELECT * EXCLUDE (n_rows, log_min, log_mid, log_max, log_width, training_idx)
FROM ({LAGGED_OBSERVATIONS})"""

PROVINCE_INDEX = f"""
SELECT province, period, count(*) AS n_obs, avg(log_mid) AS prov_mean
FROM ({COLLAPSE_DUPLICATES}) GROUP BY ALL"""

PROVINCE_TREND = f"""
SELECT *, lag(period) OVER own AS prev_period, prov_mean - lag(prov_mean) OVER own AS delta_prov
FROM ({PROVINCE_INDEX}) WINDOW own AS (PARTITION BY province ORDER BY period)"""

TRAINING_FEATURES = f"""
WITH known_trend AS (
    SELECT province, training_idx + 1 AS training_idx, delta_prov
    FROM ({PROVINCE_TREND}) JOIN ({TRAINING_INDEX}) USING (period))
SELECT zone_id, type_code, cond, period, province, band, period % 10 AS semester, split,
    log_min, log_mid, log_max, lag1_log_min, lag1_log_mid, lag1_log_max, lag1_log_width,
    delta1, lag_gap, delta_prov
FROM ({LAGGED_OBSERVATIONS})
JOIN ({TEMPORAL_SPLIT}) USING (period)
LEFT JOIN known_trend USING (province, training_idx)
WHERE lag_gap <= 4"""

SPLIT_SUMMARY = f"""
WITH spans AS (
    SELECT split, min(period) AS first_period, max(period) AS last_period, count(*) AS n_periods,
        sum(n_rows)::BIGINT AS n_rows
    FROM ({TEMPORAL_SPLIT}) GROUP BY split)
SELECT *, n_rows / (SELECT count(*) FROM quotations) AS row_share,
    (SELECT count(*) FROM ({VALID_QUOTES}) v WHERE v.split = spans.split) AS n_valid,
    (SELECT count(*) FROM ({TRAINING_FEATURES}) t WHERE t.split = spans.split) AS n_with_lag
FROM spans"""

CURRENT_PROVINCE_TREND = f"""
WITH counted AS MATERIALIZED (
    SELECT province, age, (sale_min + sale_max) / 2 AS mid
    FROM quotations JOIN ({PERIOD_AGES}) USING (period)
    WHERE age <= 2 AND province IS NOT NULL AND sale_min > 0 AND (sale_min + sale_max) / 2 > 0)
SELECT province, count(*) FILTER (age = 1) AS n_last, count(*) FILTER (age = 2) AS n_previous,
    coalesce(avg(ln(mid)) FILTER (age = 1) - avg(ln(mid)) FILTER (age = 2), 0) AS delta_prov
FROM counted GROUP BY province"""

LATEST_RECENT_QUOTES = f"""
WITH winners AS (
    SELECT * FROM ({SERIES_QUOTES}) JOIN ({PERIOD_AGES}) USING (period) WHERE age <= 5
    QUALIFY src_row = max(src_row) OVER (PARTITION BY zone_id, type_code, cond, period))
SELECT zone_id, type_code, cond, province, band, town, zone_code, type_name, age,
    period AS last_period, sale_min AS last_min, sale_max AS last_max,
    lead(period) OVER series AS prev_period, lead(sale_min) OVER series AS prev_min,
    lead(sale_max) OVER series AS prev_max
FROM winners
WINDOW series AS (PARTITION BY zone_id, type_code, cond ORDER BY period DESC)
QUALIFY row_number() OVER series = 1"""

LAST_TWO_QUOTES = f"""
SELECT * EXCLUDE (town, zone_code, type_name, age) FROM ({LATEST_RECENT_QUOTES})"""

ANCHOR_COLUMNS = """
    ln(last_min) AS lag1_log_min, ln((last_min + last_max) / 2) AS lag1_log_mid,
    ln(last_max) AS lag1_log_max, ln(last_max) - ln(last_min) AS lag1_log_width,
    ln((last_min + last_max) / 2) - ln((prev_min + prev_max) / 2) AS delta1,
    age AS lag_gap, coalesce(delta_prov, 0) AS delta_prov"""

NEXT_PERIOD_FEATURES = f"""
SELECT zone_id, type_code, cond, province, band, ({TARGET_PERIOD}) AS target_period,
    ({TARGET_PERIOD}) % 10 AS semester, {ANCHOR_COLUMNS}
FROM ({LATEST_RECENT_QUOTES}) LEFT JOIN ({CURRENT_PROVINCE_TREND}) USING (province)
WHERE age <= 4"""

TARGET_ENCODING = f"""
WITH train AS (SELECT * FROM ({VALID_QUOTES}) WHERE split = 'train')
SELECT feature, category, count(*) AS n_rows, avg(log_mid) AS mean_log_mid,
    (SELECT avg(log_mid) FROM train) AS default_log_mid
FROM train UNPIVOT (category FOR feature IN (town_code, zone_id)) GROUP BY feature, category"""

ENCODED_QUOTES = f"""
WITH train AS (SELECT * FROM ({VALID_QUOTES}) WHERE split = 'train'),
towns AS (SELECT town_code, avg(log_mid) AS town_mean FROM train GROUP BY town_code),
zones AS (SELECT zone_id, avg(log_mid) AS zone_mean FROM train GROUP BY zone_id)
SELECT src_row, town_code, zone_id,
    coalesce(town_mean, (SELECT avg(log_mid) FROM train)) AS te_town,
    coalesce(zone_mean, (SELECT avg(log_mid) FROM train)) AS te_zone,
    zone_mean IS NOT NULL AS zone_seen
FROM quotations LEFT JOIN towns USING (town_code) LEFT JOIN zones USING (zone_id)"""

BASELINE_FEATURES = f"""
SELECT src_row, split, province, band, type_code, cond, te_town, te_zone,
    period // 10 AS year, period % 10 AS semester, sale_min, sale_max
FROM ({VALID_QUOTES}) JOIN ({ENCODED_QUOTES}) USING (src_row)"""

ALL_FRAMES = f"""
SELECT split AS frame, * FROM ({TRAINING_FEATURES})
UNION ALL BY NAME SELECT 'forecast' AS frame, * FROM ({NEXT_PERIOD_FEATURES})"""

CATEGORY_CODES = f"""
WITH counts AS (
    SELECT feature, category, count(*) FILTER (frame <> 'forecast') AS n_training,
        count(*) FILTER (frame = 'forecast') AS n_forecast
    FROM ({ALL_FRAMES}) UNPIVOT (category FOR feature IN (province, band, type_code, cond))
    GROUP BY feature, category)
SELECT feature, category,
    CASE WHEN n_training > 0 THEN (row_number() OVER vocabulary - 1)::INT END AS code,
    n_training, n_forecast
FROM counts WINDOW vocabulary AS (PARTITION BY feature, n_training > 0 ORDER BY category)"""

FEATURE_DRIFT = f"""
WITH numbers AS (
    SELECT frame, lag1_log_mid, lag1_log_width, delta1, lag_gap::DOUBLE AS lag_gap, delta_prov
    FROM ({ALL_FRAMES})),
ranged AS (
    SELECT *, min(x) FILTER (frame = 'train') OVER (PARTITION BY feature) AS low,
        max(x) FILTER (frame = 'train') OVER (PARTITION BY feature) AS high
    FROM numbers UNPIVOT INCLUDE NULLS (
        x FOR feature IN (lag1_log_mid, lag1_log_width, delta1, lag_gap, delta_prov)))
SELECT feature, frame, count(*) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
    stddev_pop(x) AS std_value, count(*) FILTER (x < low - 1e-9 OR x > high + 1e-9) AS n_outside
FROM ranged GROUP BY feature, frame"""
