"""DuckDB SQL equivalents of the final results of :mod:`pricepanel.plans.streams`."""

from pricepanel.plans.quotations_sql import SERIES_QUOTES, VALID_PREDICATE
from pricepanel.plans.releases_sql import SCANNED_QUOTES
from pricepanel.plans.valuation_sql import (
    CONDITION_FALLBACK,
    DISTINCT_REQUESTS,
    VALUATIONS,
)
from pricepanel.plans.zones_sql import ZONE_STATES

INGEST_SUMMARY = f"""
SELECT delivery_id, period, count(*) AS n_rows, count(*) FILTER ({VALID_PREDICATE}) AS n_valid,
    count(DISTINCT zone_id) AS n_zones, sum(sale_min) AS sum_sale_min
FROM ({SCANNED_QUOTES}) JOIN release_files USING (file_id) GROUP BY delivery_id, period"""

SERIES_STATE = f"""
WITH winners AS (
    SELECT * FROM ({SERIES_QUOTES})
    QUALIFY src_row = max(src_row) OVER (PARTITION BY zone_id, type_code, cond, period))
SELECT zone_id, type_code, cond, period AS last_period, sale_min AS last_min, sale_max AS last_max,
    lead(period) OVER series AS prev_period, lead(sale_min) OVER series AS prev_min,
    lead(sale_max) OVER series AS prev_max
FROM winners
WINDOW series AS (PARTITION BY zone_id, type_code, cond ORDER BY period DESC)
QUALIFY row_number() OVER series = 1"""

RUNNING_PROVINCE_TREND = """
WITH means AS (
    SELECT province, period, period // 10 * 2 + period % 10 AS ordinal, count(*) AS n_rows,
        avg(ln((sale_min + sale_max) / 2)) AS mean_log_mid
    FROM quotations WHERE province IS NOT NULL AND sale_min > 0 AND (sale_min + sale_max) / 2 > 0
    GROUP BY ALL)
SELECT m.province, m.period, m.n_rows, m.mean_log_mid,
    coalesce(m.mean_log_mid - earlier.mean_log_mid, 0) AS delta_prov
FROM means m
LEFT JOIN means earlier ON earlier.province = m.province AND earlier.ordinal = m.ordinal - 1"""

ZONE_REGISTER = f"""
SELECT zone_id, min(period) OVER (PARTITION BY zone_id) AS first_period, period AS last_period,
    town, zone_code, band, zone_name
FROM ({ZONE_STATES}) QUALIFY period = max(period) OVER (PARTITION BY zone_id)"""

ANSWERED_REQUESTS = f"""
SELECT request_id, status, cond_used, est_min, est_mid, est_max, value_mid FROM ({VALUATIONS})"""

DAILY_OUTCOMES = f"""
SELECT requested_at::DATE AS request_day, status, count(*) AS n_requests,
    count(*) FILTER (cond_used <> cond_requested) AS n_fallback
FROM ({DISTINCT_REQUESTS}) JOIN ({CONDITION_FALLBACK}) USING (request_id)
WHERE requested_at IS NOT NULL GROUP BY request_day, status"""
