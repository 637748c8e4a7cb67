"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.quotations`."""

VALID_PREDICATE = "sale_min > 0 AND sale_max >= sale_min"

FILLED_QUOTES = f"""
SELECT * REPLACE (
    coalesce(province, 'NA') AS province, coalesce(band, 'NA') AS band,
    coalesce(type_code, 'NA') AS type_code, coalesce(cond, 'NA') AS cond)
FROM quotations WHERE {VALID_PREDICATE}"""

SERIES_QUOTES = f"SELECT * FROM ({FILLED_QUOTES}) WHERE zone_id IS NOT NULL"

PERIOD_AGES = """
SELECT period, row_number() OVER (ORDER BY period DESC)::INT AS age
FROM (SELECT DISTINCT period FROM quotations)"""

TARGET_PERIOD = """
SELECT CASE WHEN max(period) % 10 = 1 THEN max(period) + 1 ELSE (max(period) // 10 + 1) * 10 + 1 END
FROM quotations"""

TRAINING_INDEX = f"""
SELECT period, (row_number() OVER (ORDER BY period) - 1)::INT AS training_idx
FROM (SELECT DISTINCT period FROM quotations WHERE {VALID_PREDICATE})"""

TEMPORAL_SPLIT = """
SELECT period, n_rows,
    coalesce(sum(n_rows) OVER earlier, 0)::DOUBLE / sum(n_rows) OVER () AS share_before,
    CASE WHEN share_before < 0.6 THEN 'train' WHEN share_before < 0.8 THEN 'val' ELSE 'test' END
        AS split
FROM (SELECT period, count(*) AS n_rows FROM quotations GROUP BY period)
WINDOW earlier AS (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

FORECAST_CALENDAR = f"""
WITH periods AS (
    SELECT * FROM ({PERIOD_AGES}) UNION ALL SELECT ({TARGET_PERIOD}), 0)
SELECT period, (period // 10) || '/' || (period % 10) AS label,
    (row_number() OVER (ORDER BY period) - 1)::INT AS period_idx, training_idx,
    CASE age WHEN 0 THEN 'target' WHEN 1 THEN 'last' WHEN 2 THEN 'previous' ELSE 'history' END
        AS kind,
    age BETWEEN 1 AND 5 AS is_recent
FROM periods LEFT JOIN ({TRAINING_INDEX}) USING (period)
WHERE period IS NOT NULL"""

VALID_QUOTES = f"""
SELECT src_row, period, split, province, town_code, band, zone_id, type_code, cond,
    sale_min, sale_max, ln(sale_min) AS log_min, ln((sale_min + sale_max) / 2) AS log_mid,
    ln(sale_max) AS log_max, ln(sale_max) - ln(sale_min) AS log_width
FROM ({FILLED_QUOTES}) JOIN ({TEMPORAL_SPLIT}) USING (period)"""

QUOTE_QUALITY = f"""
SELECT period, province, count(*) AS n_rows,
    count(*) FILTER (sale_min IS NULL OR sale_max IS NULL) AS n_missing,
    count(*) FILTER (sale_min <= 0 AND sale_max IS NOT NULL) AS n_not_positive,
    count(*) FILTER (sale_min > 0 AND sale_max < sale_min) AS n_inverted,
    count(*) FILTER ({VALID_PREDICATE}) AS n_valid,
    count(*) FILTER ({VALID_PREDICATE} AND zone_id IS NULL) AS n_no_zone,
    count(*) FILTER ({VALID_PREDICATE} AND province || band || type_code || cond IS NULL) AS n_filled
FROM quotations GROUP BY period, province"""

REPEATED_QUOTES = f"""
SELECT zone_id, type_code, cond, period, count(*) AS n_rows,
    count(DISTINCT (sale_min, sale_max)) AS n_ranges,
    exp(avg(ln((sale_min + sale_max) / 2))) AS mean_mid,
    arg_max((sale_min + sale_max) / 2, src_row) AS last_mid
FROM ({SERIES_QUOTES}) GROUP BY ALL HAVING count(*) > 1"""

SERIES_COVERAGE = f"""
WITH steps AS (
    SELECT *, lag(age) OVER (PARTITION BY zone_id, type_code, cond ORDER BY period) - age AS gap
    FROM (SELECT DISTINCT zone_id, type_code, cond, period FROM ({SERIES_QUOTES}))
    JOIN ({PERIOD_AGES}) USING (period))
SELECT zone_id, type_code, cond, min(period) AS first_period, max(period) AS last_period,
    count(*) AS n_periods, max(gap) AS longest_gap, min(age) AS age, min(age) <= 4 AS is_fresh
FROM steps GROUP BY zone_id, type_code, cond"""
