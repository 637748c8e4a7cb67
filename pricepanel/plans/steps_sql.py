"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.steps`."""

from pricepanel.plans.evaluation_sql import TREE_TRAVERSAL_CTES
from pricepanel.plans.features_sql import (
    COLLAPSE_DUPLICATES,
    CURRENT_PROVINCE_TREND,
    LAGGED_OBSERVATIONS,
    LAST_TWO_QUOTES,
    NEXT_PERIOD_FEATURES,
    PROVINCE_TREND,
)
from pricepanel.plans.quotations_sql import (
    PERIOD_AGES,
    SERIES_QUOTES,
    TEMPORAL_SPLIT,
    TRAINING_INDEX,
    VALID_PREDICATE,
    VALID_QUOTES,
)
from pricepanel.plans.releases_sql import DATED_FILES, FIELD_CTES
from pricepanel.plans.valuation_sql import VALUATIONS
from pricepanel.plans.zones_sql import TRIM_WHITESPACE_PATTERN

RAW_FIELD_VALUES = f"""
WITH {FIELD_CTES},
meanings(name, field) AS (
    VALUES ('Prov', 'province'), ('Comune_amm', 'town_code'), ('Comune_descrizione', 'town'),
        ('Fascia', 'band'), ('Zona', 'zone_code'), ('LinkZona', 'zone_id'),
        ('Cod_Tip', 'type_code'), ('Descr_Tipologia', 'type_name'), ('Stato', 'cond'),
        ('Compr_min', 'sale_min'), ('Compr_max', 'sale_max'),
        ('Loc_min', 'rent_min'), ('Loc_max', 'rent_max'))
SELECT field, unquoted AS raw, count(*) AS n_lines, text, price,
    field[1:5] IN ('sale_', 'rent_') AS is_price
FROM cells JOIN meanings USING (name) JOIN ({DATED_FILES}) USING (file_id)
WHERE kind = 'quotes' GROUP BY ALL"""

CLEANED_TEXTS = f"""
SELECT field, raw, n_lines, text AS cleaned FROM ({RAW_FIELD_VALUES})
WHERE NOT is_price AND text IS DISTINCT FROM raw"""

PARSED_PRICES = (
    f"SELECT field, raw, n_lines, price FROM ({RAW_FIELD_VALUES}) WHERE is_price"
)

CLEANED_ZONE_NAMES = f"""
SELECT DISTINCT zone_name, regexp_replace(trim(zone_name, ''''), {TRIM_WHITESPACE_PATTERN}, '', 'g') AS cleaned
FROM zone_snapshots WHERE zone_name IS NOT NULL"""

PANEL_SUMMARY = f"""
SELECT period, count(src_row) AS n_quotes, count(*) - count(src_row) AS n_zones,
    count(*) FILTER ({VALID_PREDICATE}) AS n_valid, sum(sale_min) AS sum_sale_min, split
FROM (FROM quotations UNION ALL BY NAME FROM zone_snapshots)
LEFT JOIN ({TEMPORAL_SPLIT}) USING (period) GROUP BY period, split"""

PERIOD_COUNTS = f"""
SELECT period, count(*) AS n_rows, count(*) FILTER ({VALID_PREDICATE}) AS n_valid,
    count(DISTINCT [province]) AS n_provinces
FROM quotations GROUP BY period"""

PERIOD_LABELS = """
SELECT DISTINCT period, period // 10 AS year, period % 10 AS semester,
    (period // 10) || '/' || (period % 10) AS label
FROM quotations"""

DUE_PERIODS = """
SELECT province, max(period) AS period,
    CASE max(period) % 10 WHEN 1 THEN max(period) + 1 ELSE (max(period) // 10 + 1) * 10 + 1 END
        AS next_period
FROM quotations GROUP BY province"""

LATEST_PERIODS = f"SELECT period FROM ({PERIOD_AGES}) WHERE age <= 5"

PERIOD_INDEX = """
SELECT src_row, period, (dense_rank() OVER (ORDER BY period) - 1)::INT AS period_idx
FROM quotations"""

LABELLED_QUOTES = (
    f"SELECT q.*, split FROM quotations q JOIN ({TEMPORAL_SPLIT}) USING (period)"
)

TRAIN_QUOTES = (
    f"SELECT * EXCLUDE (split) FROM ({LABELLED_QUOTES}) WHERE split = 'train'"
)

FILLED_CATEGORIES = """
SELECT * REPLACE (
    coalesce(province, 'NA') AS province, coalesce(band, 'NA') AS band,
    coalesce(type_code, 'NA') AS type_code, coalesce(cond, 'NA') AS cond)
FROM quotations"""

LOG_MEASURES = (
    f"SELECT src_row, log_min, log_mid, log_max, log_width FROM ({VALID_QUOTES})"
)

PROVINCE_INDEX = f"SELECT province, period, n_obs, prov_mean FROM ({PROVINCE_TREND})"

MOMENTUM_AND_GAP = f"""
SELECT zone_id, type_code, cond, period, province, band,
    lag(period) OVER (PARTITION BY zone_id, type_code, cond ORDER BY period, province, band)
        AS lag1_period,
    lag_gap, delta1
FROM ({LAGGED_OBSERVATIONS})"""

FRESH_ROWS = f"SELECT * EXCLUDE (delta1) FROM ({MOMENTUM_AND_GAP}) WHERE lag_gap <= 4"

LAGGED_TRENDS = f"""
WITH known AS (
    SELECT province, training_idx + 1 AS training_idx, delta_prov
    FROM ({PROVINCE_TREND}) JOIN ({TRAINING_INDEX}) USING (period))
SELECT zone_id, type_code, cond, period, province, band, delta_prov
FROM ({COLLAPSE_DUPLICATES}) JOIN ({TRAINING_INDEX}) USING (period)
LEFT JOIN known USING (province, training_idx)"""

RECENT_QUOTES = f"SELECT * FROM ({SERIES_QUOTES}) WHERE period IN ({LATEST_PERIODS})"

LAST_PER_PERIOD = f"""
SELECT zone_id, type_code, cond, period, src_row, sale_min, sale_max FROM ({RECENT_QUOTES})
QUALIFY src_row = max(src_row) OVER (PARTITION BY zone_id, type_code, cond, period)"""

CURRENT_TRENDS = f"""
SELECT zone_id, type_code, cond, province, coalesce(delta_prov, 0) AS delta_prov
FROM ({LAST_TWO_QUOTES}) LEFT JOIN ({CURRENT_PROVINCE_TREND}) USING (province)"""

RESTORED_LEVELS = f"""
WITH RECURSIVE features AS ({NEXT_PERIOD_FEATURES}), {TREE_TRAVERSAL_CTES}
SELECT zone_id, type_code, cond, exp(lag1_log_min + q10_min) AS q10_min,
    exp(lag1_log_mid + q50_mid) AS q50_mid, exp(lag1_log_max + q90_max) AS q90_max
FROM scored"""

ORDERED_INTERVALS = f"""
SELECT zone_id, type_code, cond, least(q10_min, q90_max) AS est_min,
    greatest(q10_min, q90_max) AS est_max, q10_min > q90_max AS crossed
FROM ({RESTORED_LEVELS})"""

PROPERTY_VALUES = f"""
SELECT request_id, area, value_min, value_mid, value_max FROM ({VALUATIONS})
WHERE value_mid IS NOT NULL"""
