"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.valuation`."""

from pricepanel.plans.evaluation_sql import ESTIMATE_COLUMNS, TREE_TRAVERSAL_CTES
from pricepanel.plans.features_sql import ANCHOR_COLUMNS, CURRENT_PROVINCE_TREND
from pricepanel.plans.forecasts_sql import ESTIMATES
from pricepanel.plans.quotations_sql import PERIOD_AGES, TARGET_PERIOD, VALID_PREDICATE

DISTINCT_REQUESTS = "SELECT DISTINCT * FROM valuation_requests"

RESOLVED_ZONES = f"""
WITH newest AS (
    SELECT * FROM quotations
    QUALIFY row_number() OVER (PARTITION BY town, zone_code ORDER BY period DESC, src_row DESC) = 1)
SELECT request_id, src_row IS NOT NULL AS found, period, zone_id, province, band
FROM ({DISTINCT_REQUESTS}) r
LEFT JOIN newest q ON upper(q.town) = upper(r.town) AND q.zone_code = upper(r.zone_code)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY period DESC, src_row DESC) = 1"""

RESOLVED_TYPES = f"""
WITH newest AS (
    SELECT * FROM quotations
    QUALIFY row_number() OVER (
        PARTITION BY type_code, type_name ORDER BY period DESC, src_row DESC) = 1)
SELECT request_id,
    CASE WHEN type_code = type_query THEN 'code' WHEN src_row IS NOT NULL THEN 'name' END
        AS matched_by,
    type_code, type_name
FROM ({DISTINCT_REQUESTS}) LEFT JOIN newest ON type_code = type_query OR upper(type_name) = upper(type_query)
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY type_code IS DISTINCT FROM type_query, period DESC, src_row DESC) = 1"""

FULL_HISTORY = f"""
SELECT zone_id, type_code, coalesce(cond, 'NA') AS cond, row_number() OVER series::INT AS position,
    src_row, period, province, band, sale_min, sale_max
FROM quotations WHERE {VALID_PREDICATE} AND zone_id IS NOT NULL AND type_code IS NOT NULL
WINDOW series AS (
    PARTITION BY zone_id, type_code, coalesce(cond, 'NA') ORDER BY period DESC, src_row DESC)"""

RECENT_HISTORY = f"SELECT * FROM ({FULL_HISTORY}) WHERE position <= 4"

CONDITION_FALLBACK = f"""
WITH newest AS (SELECT * FROM ({FULL_HISTORY}) WHERE position = 1),
chosen AS (
    SELECT request_id, found, matched_by, z.zone_id, t.type_code,
        coalesce(r.cond, 'NORMALE') AS cond_requested, coalesce(own.cond, usual.cond) AS cond_used,
        coalesce(own.period, usual.period) AS last_period
    FROM ({DISTINCT_REQUESTS}) r
    JOIN ({RESOLVED_ZONES}) z USING (request_id)
    JOIN ({RESOLVED_TYPES}) t USING (request_id)
    LEFT JOIN newest own ON own.zone_id = z.zone_id AND own.type_code = t.type_code
        AND own.cond = coalesce(r.cond, 'NORMALE')
    LEFT JOIN newest usual ON usual.zone_id = z.zone_id AND usual.type_code = t.type_code
        AND usual.cond = 'NORMALE')
SELECT request_id,
    CASE WHEN NOT found THEN 'zone_not_found' WHEN matched_by IS NULL THEN 'type_not_found'
        WHEN cond_used IS NULL THEN 'no_history'
        WHEN last_period < (SELECT min(period) FROM ({PERIOD_AGES}) WHERE age <= 4) THEN 'stale'
        ELSE 'ok' END AS status,
    zone_id, type_code, cond_requested, cond_used, last_period
FROM chosen"""

ELIGIBLE_REQUESTS = f"""
WITH history AS ({RECENT_HISTORY}),
ranges AS (
    SELECT request_id, z.province, z.band, f.type_code, cond_used AS cond, last_period AS period,
        one.sale_min AS last_min, one.sale_max AS last_max,
        two.sale_min AS prev_min, two.sale_max AS prev_max
    FROM ({CONDITION_FALLBACK}) f
    JOIN ({RESOLVED_ZONES}) z USING (request_id)
    JOIN history one ON one.zone_id = f.zone_id AND one.type_code = f.type_code
        AND one.cond = cond_used AND one.position = 1
    LEFT JOIN history two ON two.zone_id = f.zone_id AND two.type_code = f.type_code
        AND two.cond = cond_used AND two.position = 2
    WHERE status = 'ok')
SELECT request_id, province, band, type_code, cond, ({TARGET_PERIOD}) % 10 AS semester,
    {ANCHOR_COLUMNS}, period, last_min, last_max
FROM ranges JOIN ({PERIOD_AGES}) USING (period)
LEFT JOIN ({CURRENT_PROVINCE_TREND}) USING (province)"""

VALUATION_FEATURES = (
    f"SELECT * EXCLUDE (period, last_min, last_max) FROM ({ELIGIBLE_REQUESTS})"
)

VALUATIONS = f"""
WITH RECURSIVE features AS ({ELIGIBLE_REQUESTS}), {TREE_TRAVERSAL_CTES},
priced AS (
    SELECT request_id, (period // 10) || '/' || (period % 10) AS last_period, last_min, last_max,
        {ESTIMATE_COLUMNS}
    FROM scored)
SELECT request_id, status, z.zone_id, z.band, t.type_code, t.type_name, cond_requested, cond_used,
    (({TARGET_PERIOD}) // 10) || '/' || (({TARGET_PERIOD}) % 10) AS target_period,
    priced.last_period, last_min, last_max, est_min, est_mid, est_max, area,
    est_min * nullif(area, 0) AS value_min, est_mid * nullif(area, 0) AS value_mid,
    est_max * nullif(area, 0) AS value_max
FROM ({DISTINCT_REQUESTS})
JOIN ({RESOLVED_ZONES}) z USING (request_id)
JOIN ({RESOLVED_TYPES}) t USING (request_id)
JOIN ({CONDITION_FALLBACK}) USING (request_id)
LEFT JOIN priced USING (request_id)"""

PORTFOLIO_TOTALS = f"""
SELECT portfolio_id, count(*) AS n_requests, count(*) FILTER (status <> 'ok') AS n_failed,
    count(*) FILTER (status = 'ok' AND cond_used <> cond_requested) AS n_fallback,
    count(*) FILTER (valued) AS n_valued, sum(v.area) FILTER (valued) AS total_area,
    sum(value_min) FILTER (valued) AS total_min, sum(value_mid) FILTER (valued) AS total_mid,
    sum(value_max) FILTER (valued) AS total_max
FROM (SELECT *, status = 'ok' AND area > 0 AS valued FROM ({VALUATIONS})) v
JOIN ({DISTINCT_REQUESTS}) USING (request_id) WHERE portfolio_id IS NOT NULL GROUP BY portfolio_id"""

PORTFOLIO_VALUE_HISTORY = f"""
WITH reach AS MATERIALIZED (
    SELECT zone_id, type_code, cond AS cond_used, position, period AS quoted,
        (sale_min + sale_max) / 2 AS price, age - unnest([0, 1, 2, 3]) AS age
    FROM ({FULL_HISTORY}) JOIN ({PERIOD_AGES}) USING (period)),
prices AS MATERIALIZED (
    SELECT * FROM reach JOIN ({PERIOD_AGES}) USING (age)
    QUALIFY row_number() OVER (
        PARTITION BY zone_id, type_code, cond_used, period ORDER BY position) = 1)
SELECT portfolio_id, period, count(*) AS n_priced, count(*) FILTER (quoted < period) AS n_carried,
    sum(area) AS total_area, sum(price * area) AS total_value
FROM ({DISTINCT_REQUESTS}) JOIN ({CONDITION_FALLBACK}) USING (request_id)
JOIN prices USING (zone_id, type_code, cond_used)
WHERE portfolio_id IS NOT NULL AND area > 0 AND status IN ('ok', 'stale')
GROUP BY portfolio_id, period"""

VALUATION_VS_PUBLISHED = f"""
SELECT v.zone_id, v.type_code, cond_used AS cond, count(*) AS n_requests,
    e.est_mid AS published_mid, min(v.est_mid) AS least_mid, max(v.est_mid) AS greatest_mid,
    count(*) FILTER (abs(v.est_mid - e.est_mid) > 0.5) AS n_disagree
FROM ({VALUATIONS}) v
LEFT JOIN ({ESTIMATES}) e
    ON e.zone_id = v.zone_id AND e.type_code = v.type_code AND e.cond = cond_used
WHERE status = 'ok' GROUP BY v.zone_id, v.type_code, cond_used, e.est_mid"""
