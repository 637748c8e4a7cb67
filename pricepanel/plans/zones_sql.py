"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.zones`."""

# Matches leading and trailing Unicode whitespace.
TRIM_WHITESPACE_PATTERN = r"'^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$'"

TOWN_ZONES = """
WITH newest AS (
    SELECT upper(town) AS town_key, * FROM zone_snapshots WHERE town IS NOT NULL
    QUALIFY period = max(period) OVER (PARTITION BY upper(town)))
SELECT town_key, row_number() OVER menu::INT AS position, period, zone_code, band, zone_id,
    max(zone_name) AS zone_name
FROM newest GROUP BY town_key, period, zone_code, band, zone_id
WINDOW menu AS (
    PARTITION BY town_key ORDER BY band NULLS FIRST, zone_code NULLS FIRST, zone_id NULLS FIRST)"""

ZONE_TYPES = """
WITH newest AS (
    SELECT * FROM quotations WHERE zone_id IS NOT NULL
    QUALIFY period = max(period) OVER (PARTITION BY zone_id)),
types AS (
    SELECT zone_id, period, type_code, max(type_name) AS type_name,
        string_agg(DISTINCT cond, ',' ORDER BY cond) AS conds
    FROM newest GROUP BY zone_id, period, type_code)
SELECT zone_id, row_number() OVER menu::INT AS position, period, type_code, type_name, conds
FROM types
WINDOW menu AS (PARTITION BY zone_id ORDER BY type_name NULLS FIRST, type_code NULLS FIRST)"""

REQUESTED_ZONE_TYPES = f"""
WITH asked AS (
    SELECT DISTINCT upper(town) AS town_key, upper(zone_code) AS zone_key
    FROM valuation_requests WHERE town IS NOT NULL AND zone_code IS NOT NULL),
zones AS (
    SELECT town_key, zone_code AS zone_key, zone_id, true AS listed FROM ({TOWN_ZONES})
    QUALIFY position = min(position) OVER (PARTITION BY town_key, zone_code))
SELECT town_key, zone_key, listed IS NOT NULL AS found, zone_id,
    coalesce(position, 0) AS position, type_code, type_name, conds
FROM asked LEFT JOIN zones USING (town_key, zone_key) LEFT JOIN ({ZONE_TYPES}) USING (zone_id)"""

ZONE_DIRECTORY = f"""
SELECT regexp_replace(town, {TRIM_WHITESPACE_PATTERN}, '', 'g') AS town, zone_code, band,
    regexp_replace(trim(zone_name, ''''), {TRIM_WHITESPACE_PATTERN}, '', 'g') AS zone_name, zone_id
FROM (
    SELECT DISTINCT town, zone_code, band, zone_name, zone_id FROM zone_snapshots
    WHERE period = (SELECT max(period) FROM zone_snapshots))"""

ZONE_STATES = """
SELECT * FROM zone_snapshots WHERE zone_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY zone_id, period
    ORDER BY town DESC NULLS LAST, zone_code DESC NULLS LAST, band DESC NULLS LAST,
        zone_name DESC NULLS LAST) = 1"""

ZONE_HISTORY = f"""
WITH runs AS (
    SELECT *, period // 10 * 2 + period % 10 - row_number() OVER same_state AS run
    FROM ({ZONE_STATES})
    WINDOW same_state AS (PARTITION BY zone_id, town, zone_code, band, zone_name ORDER BY period))
SELECT zone_id, min(period) AS valid_from, max(period) AS valid_to, town, zone_code, band,
    zone_name, max(period) = (SELECT max(period) FROM zone_snapshots) AS is_current
FROM runs GROUP BY zone_id, run, town, zone_code, band, zone_name"""

ZONE_RECONCILIATION = """
SELECT period, zone_id, 'not_listed' AS problem, count(*) AS n_rows,
    zone_id IN (SELECT zone_id FROM zone_snapshots WHERE zone_id IS NOT NULL) AS in_other_period
FROM quotations ANTI JOIN zone_snapshots USING (period, zone_id)
WHERE zone_id IS NOT NULL GROUP BY period, zone_id
UNION ALL
SELECT period, zone_id, 'not_quoted', count(*),
    zone_id IN (SELECT zone_id FROM quotations WHERE zone_id IS NOT NULL)
FROM zone_snapshots ANTI JOIN quotations USING (period, zone_id)
WHERE zone_id IS NOT NULL GROUP BY period, zone_id"""

AMBIGUOUS_ZONE_LOOKUPS = """
WITH placed AS (
    SELECT upper(town) AS town_key, *,
        max(period) OVER (PARTITION BY upper(town), zone_code) AS last_period
    FROM quotations WHERE town IS NOT NULL AND zone_code IS NOT NULL)
SELECT town_key, zone_code, count(DISTINCT zone_id) AS n_zone_ids,
    count(DISTINCT town_code) AS n_town_codes, last_period,
    count(DISTINCT zone_id) FILTER (period = last_period) AS n_last_zone_ids,
    first(zone_id ORDER BY period DESC, src_row DESC) AS chosen_zone_id
FROM placed GROUP BY town_key, zone_code, last_period HAVING n_zone_ids > 1"""
