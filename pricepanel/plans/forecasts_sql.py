"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.forecasts`."""

from pricepanel.plans.evaluation_sql import ESTIMATE_COLUMNS, TREE_TRAVERSAL_CTES
from pricepanel.plans.features_sql import (
    LATEST_RECENT_QUOTES,
    NEXT_PERIOD_FEATURES,
    TRAINING_FEATURES,
)
from pricepanel.plans.quotations_sql import TARGET_PERIOD
from pricepanel.plans.releases_sql import IMPORTED_LINES
from pricepanel.plans.zones_sql import (
    TRIM_WHITESPACE_PATTERN,
    TOWN_ZONES,
    ZONE_DIRECTORY,
    ZONE_TYPES,
)

ESTIMATED_SERIES = f"""
SELECT * REPLACE (
    regexp_replace(town, {TRIM_WHITESPACE_PATTERN}, '', 'g') AS town,
    regexp_replace(zone_code, {TRIM_WHITESPACE_PATTERN}, '', 'g') AS zone_code,
    regexp_replace(type_name, {TRIM_WHITESPACE_PATTERN}, '', 'g') AS type_name,
    (last_period // 10) || '/' || (last_period % 10) AS last_period)
FROM ({LATEST_RECENT_QUOTES}) WHERE age <= 4"""

ESTIMATES = f"""
WITH RECURSIVE features AS ({NEXT_PERIOD_FEATURES}), {TREE_TRAVERSAL_CTES}
SELECT town, zone_code, zone_id, scored.band, type_code, type_name, cond,
    round_even(least(last_min * exp(q10_min), last_max * exp(q90_max)), 0) AS est_min,
    round_even((last_min + last_max) / 2 * exp(q50_mid), 0) AS est_mid,
    round_even(greatest(last_min * exp(q10_min), last_max * exp(q90_max)), 0) AS est_max,
    last_period, last_min, last_max
FROM scored JOIN ({ESTIMATED_SERIES}) USING (zone_id, type_code, cond)"""

EDITION_SUMMARY = f"""
SELECT (({TARGET_PERIOD}) // 10) || '/' || (({TARGET_PERIOD}) % 10) AS target_period,
    (SELECT (max(period) // 10) || '/' || (max(period) % 10) FROM quotations) AS last_period,
    current_date AS build_date, count(*) AS n_estimates, count(*) AS n_estimate_rows,
    sum(est_mid) AS sum_est_mid, (SELECT count(*) FROM ({ZONE_DIRECTORY})) AS n_directory_rows
FROM ({ESTIMATES})"""

MANIFEST = f"SELECT target_period, last_period, build_date, n_estimates FROM ({EDITION_SUMMARY})"

EDITION_CONTENTS = f"""
SELECT town, count(est_mid) AS n_estimates, count(*) - count(est_mid) AS n_directory_rows
FROM (SELECT town, est_mid FROM ({ESTIMATES}) UNION ALL SELECT town, NULL FROM ({ZONE_DIRECTORY}))
GROUP BY town"""

SELECTED_ESTIMATES = f"""
SELECT selection_id, zone_id IS NOT NULL AS found, zone_id, type_code, est_min, est_mid, est_max,
    last_period, last_min, last_max,
    CASE WHEN area > 0 THEN est_min * area END AS value_min,
    CASE WHEN area > 0 THEN est_mid * area END AS value_mid,
    CASE WHEN area > 0 THEN est_max * area END AS value_max
FROM app_selections LEFT JOIN ({ESTIMATES}) USING (town, zone_code, type_name, cond)
QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY zone_id, type_code) = 1"""

ESTIMATE_FACETS = f"""
SELECT town, zone_code, type_name, dense_rank() OVER (ORDER BY town)::INT AS town_position,
    row_number() OVER (PARTITION BY town, zone_code ORDER BY type_name)::INT AS type_position,
    count(*) AS n_estimates
FROM ({ESTIMATED_SERIES}) WHERE town || zone_code || type_name IS NOT NULL
GROUP BY town, zone_code, type_name"""

ZONE_OPTIONS = f"""
SELECT town, row_number() OVER menu::INT AS position, e.zone_code, e.band, zone_id,
    e.zone_code || ' — fascia ' || e.band
        || CASE WHEN max(zone_name) <> '' THEN ' — ' || max(zone_name) ELSE '' END AS label
FROM ({ESTIMATED_SERIES}) e LEFT JOIN ({ZONE_DIRECTORY}) USING (town, zone_id)
WHERE town IS NOT NULL AND e.zone_code IS NOT NULL GROUP BY town, e.zone_code, e.band, zone_id
WINDOW menu AS (PARTITION BY town ORDER BY e.band, e.zone_code, zone_id)"""

CONDITION_OPTIONS = f"""
WITH offered AS (
    SELECT DISTINCT town, zone_code, type_name, cond,
        CASE cond WHEN 'OTTIMO' THEN 1 WHEN 'NORMALE' THEN 2 WHEN 'SCADENTE' THEN 3 END AS grade
    FROM ({ESTIMATED_SERIES}) WHERE town || zone_code || type_name IS NOT NULL)
SELECT town, zone_code, type_name, cond, row_number() OVER (menu ORDER BY grade)::INT AS position,
    row_number() OVER (menu ORDER BY cond <> 'NORMALE', grade) = 1 AS is_default
FROM offered WHERE grade IS NOT NULL WINDOW menu AS (PARTITION BY town, zone_code, type_name)"""

CONSTANT_FORECAST = f"""
WITH train AS (SELECT * FROM ({TRAINING_FEATURES}) WHERE split = 'train')
SELECT zone_id, type_code, cond, {ESTIMATE_COLUMNS}
FROM (
    SELECT *, (SELECT quantile_cont(log_min - lag1_log_min, 0.1) FROM train) AS q10_min,
        (SELECT quantile_cont(log_mid - lag1_log_mid, 0.5) FROM train) AS q50_mid,
        (SELECT quantile_cont(log_max - lag1_log_max, 0.9) FROM train) AS q90_max
    FROM ({NEXT_PERIOD_FEATURES}))"""

_NEXT_STEP_COLUMNS = """
    zone_id, type_code, cond, province, band, step + 1 AS step,
    period + CASE semester WHEN 1 THEN 1 ELSE 9 END AS period, 3 - semester AS semester,
    lag1_log_mid + q50_mid AS lag1_log_mid, lag1_log_width, q50_mid AS delta1, 1 AS lag_gap,
    avg(q50_mid) OVER (PARTITION BY province) AS delta_prov"""

MULTI_STEP_FORECAST = f"""
WITH step1 AS MATERIALIZED (
    WITH RECURSIVE features AS (
        SELECT *, 1 AS step, target_period AS period FROM ({NEXT_PERIOD_FEATURES})), {TREE_TRAVERSAL_CTES}
    FROM scored),
step2 AS MATERIALIZED (
    WITH RECURSIVE features AS (SELECT {_NEXT_STEP_COLUMNS} FROM step1), {TREE_TRAVERSAL_CTES} FROM scored),
step3 AS MATERIALIZED (
    WITH RECURSIVE features AS (SELECT {_NEXT_STEP_COLUMNS} FROM step2), {TREE_TRAVERSAL_CTES} FROM scored),
step4 AS MATERIALIZED (
    WITH RECURSIVE features AS (SELECT {_NEXT_STEP_COLUMNS} FROM step3), {TREE_TRAVERSAL_CTES} FROM scored)
SELECT zone_id, type_code, cond, step, period, exp(lag1_log_mid + q50_mid) AS est_mid
FROM (
    FROM step1 UNION ALL BY NAME FROM step2 UNION ALL BY NAME FROM step3
    UNION ALL BY NAME FROM step4)"""

REFRESHED_ESTIMATES = f"""
WITH quotations AS MATERIALIZED (SELECT * FROM ({IMPORTED_LINES}) WHERE kind = 'quotes')
SELECT * FROM ({ESTIMATES}) WHERE (SELECT count(DISTINCT period) FROM quotations) >= 2"""

EDITION_CHANGES = f"""
WITH everything AS (FROM quotations),
earlier AS MATERIALIZED (
    WITH quotations AS (FROM everything WHERE period < (SELECT max(period) FROM everything))
    FROM ({ESTIMATES}) WHERE (SELECT count(DISTINCT period) FROM quotations) >= 2),
later AS MATERIALIZED (FROM ({ESTIMATES})),
changed AS (
    SELECT 'appeared' AS change, * FROM later ANTI JOIN earlier USING (zone_id, type_code, cond)
    UNION ALL SELECT 'vanished', * FROM earlier ANTI JOIN later USING (zone_id, type_code, cond)
    UNION ALL SELECT 'moved', later.* FROM later JOIN earlier USING (zone_id, type_code, cond)
    WHERE 10 * later.est_mid NOT BETWEEN 9 * earlier.est_mid AND 11 * earlier.est_mid)
SELECT zone_id, type_code, cond, change, changed.town, changed.zone_code, changed.type_name,
    earlier.last_period AS old_last_period, later.last_period AS new_last_period,
    earlier.est_mid AS old_mid, later.est_mid AS new_mid,
    (later.est_mid - earlier.est_mid) / nullif(earlier.est_mid, 0) AS relative_change
FROM changed
LEFT JOIN earlier USING (zone_id, type_code, cond)
LEFT JOIN later USING (zone_id, type_code, cond)"""

CATALOG_LISTING = f"""
WITH imported AS MATERIALIZED ({IMPORTED_LINES}),
quotations AS MATERIALIZED (FROM imported WHERE kind = 'quotes'),
zone_snapshots AS (FROM imported WHERE kind = 'zones'),
counts AS (
    SELECT zone_id, type_code, count(*) AS n FROM ({ESTIMATES})
    WHERE (SELECT count(DISTINCT period) FROM quotations) >= 2 GROUP BY zone_id, type_code)
SELECT town_key, z.position AS zone_position, zone_code, band, zone_id, zone_name,
    coalesce(t.position, 0) AS type_position, t.period AS quoted_period, type_code, type_name,
    conds, coalesce(n, 0) AS n_estimates
FROM ({TOWN_ZONES}) z
LEFT JOIN ({ZONE_TYPES}) t USING (zone_id)
LEFT JOIN counts USING (zone_id, type_code)"""
