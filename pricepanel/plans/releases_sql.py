"""DuckDB SQL equivalents of the queries in :mod:`pricepanel.plans.releases`."""

from pricepanel.plans.quotations_sql import TEMPORAL_SPLIT, VALID_PREDICATE
from pricepanel.plans.zones_sql import TRIM_WHITESPACE_PATTERN

DATED_FILES = """
WITH announced AS (
    SELECT *, regexp_extract(banner_line, 'Semestre [0-9]{4}/[0-9]') AS notice,
        CASE WHEN ends_with(file_name, '_VALORI.csv') THEN 'quotes'
            WHEN ends_with(file_name, '_ZONE.csv') THEN 'zones' END AS kind
    FROM release_files)
SELECT *, CASE WHEN notice[15] IN ('1', '2') THEN notice[10:13]::INT END AS year,
    CASE WHEN notice[15] IN ('1', '2') THEN notice[15]::INT END AS semester,
    year * 10 + semester AS period
FROM announced"""

FILE_PERIODS = f"""
SELECT file_id, delivery_id, kind, year, semester, period,
    (SELECT count(*) FROM release_lines l WHERE l.file_id = f.file_id) AS n_lines
FROM ({DATED_FILES}) f WHERE kind IS NOT NULL"""

MISSING_PERIODS = f"""
WITH claimed AS (SELECT * FROM ({DATED_FILES}) WHERE kind = 'quotes' AND period IS NOT NULL),
spanned AS (
    SELECT delivery_id, unnest(range(min(period), max(period)))::INT AS period
    FROM claimed GROUP BY delivery_id)
SELECT delivery_id, period, (period // 10) || '/' || (period % 10) AS label
FROM spanned ANTI JOIN claimed USING (delivery_id, period) WHERE period % 10 IN (1, 2)"""

DUPLICATE_PERIODS = f"""
WITH bodies AS (
    SELECT file_id, list(line_text ORDER BY line_id) AS body FROM release_lines GROUP BY file_id)
SELECT delivery_id, period, count(*) AS n_files,
    string_agg(file_name, ',' ORDER BY file_name) AS file_names,
    count(DISTINCT (header_line, coalesce(body, []))) = 1 AS same_content
FROM ({DATED_FILES}) LEFT JOIN bodies USING (file_id)
WHERE kind = 'quotes' AND period IS NOT NULL GROUP BY delivery_id, period HAVING n_files > 1"""

DELIVERY_STATUS = f"""
SELECT delivery_id,
    CASE WHEN count(*) FILTER (kind = 'quotes') = 0 THEN 'no_quote_files'
        WHEN bool_or(kind = 'quotes' AND period IS NULL) THEN 'bad_banner'
        WHEN delivery_id IN (SELECT delivery_id FROM ({MISSING_PERIODS})) THEN 'missing_period'
        WHEN count(period) FILTER (kind = 'quotes')
            > count(DISTINCT period) FILTER (kind = 'quotes') THEN 'duplicate_period'
        WHEN bool_or(kind = 'zones' AND period IS NULL) THEN 'bad_zone_banner'
        ELSE 'ok' END AS status,
    count(*) FILTER (kind = 'quotes') AS n_quote_files,
    count(*) FILTER (kind = 'zones') AS n_zone_files,
    min(period) FILTER (kind = 'quotes') AS first_period,
    max(period) FILTER (kind = 'quotes') AS last_period
FROM ({DATED_FILES}) GROUP BY delivery_id"""

# CTEs with one row per field: ``header`` holds each file's column names, and ``cells`` holds
# the fields of its data lines, each with its column name and parsed price.
FIELD_CTES = rf"""
split_lines AS (
    SELECT file_id, line_id,
        regexp_extract_all(';' || line_text, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1) AS raws
    FROM (
        SELECT file_id, line_id, line_text FROM release_lines
        UNION ALL SELECT file_id, NULL, header_line FROM release_files)),
raw_fields AS (
    SELECT file_id, line_id, unnest(raws) AS raw, generate_subscripts(raws, 1) AS place
    FROM split_lines),
fields AS MATERIALIZED (
    SELECT file_id, line_id, place,
        CASE WHEN starts_with(raw, '"')
            THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                || regexp_extract(raw, '^"((?:[^"]|"")*)"?(.*)', 2)
            ELSE raw END AS unquoted,
        nullif(regexp_replace(unquoted, {TRIM_WHITESPACE_PATTERN}, '', 'g'), '') AS text
    FROM raw_fields),
header AS (
    SELECT file_id, text AS name, min(place) AS place, max(place) AS last_place
    FROM fields WHERE line_id IS NULL AND text IS NOT NULL GROUP BY file_id, text),
cells AS (
    SELECT file_id, line_id, place, name, unquoted, text,
        replace(replace(text, '.', ''), ',', '.') AS plain,
        CASE WHEN regexp_full_match(plain, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(plain AS DOUBLE)) THEN try_cast(plain AS DOUBLE) END AS price
    FROM fields LEFT JOIN header USING (file_id, place) WHERE line_id IS NOT NULL)"""

SCANNED_LINES = f"""
WITH {FIELD_CTES}
SELECT kind, file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_id) AS row_no,
    year, semester, period,
    max(text) FILTER (name = 'Prov') AS province,
    max(text) FILTER (name = 'Comune_amm') AS town_code,
    max(text) FILTER (name = 'Comune_descrizione') AS town,
    max(text) FILTER (name = 'Fascia') AS band,
    max(text) FILTER (name = 'Zona') AS zone_code,
    max(text) FILTER (name = 'LinkZona') AS zone_id,
    max(text) FILTER (name = 'Zona_Descr') AS zone_name,
    max(text) FILTER (name = 'Cod_Tip') AS type_code,
    max(text) FILTER (name = 'Descr_Tipologia') AS type_name,
    max(text) FILTER (name = 'Stato') AS cond,
    max(price) FILTER (name = 'Compr_min') AS sale_min,
    max(price) FILTER (name = 'Compr_max') AS sale_max,
    max(price) FILTER (name = 'Loc_min') AS rent_min,
    max(price) FILTER (name = 'Loc_max') AS rent_max
FROM cells JOIN ({DATED_FILES}) USING (file_id) WHERE period IS NOT NULL
GROUP BY kind, file_id, line_id, year, semester, period HAVING count(text) > 0"""

SCANNED_QUOTES = (
    f"SELECT * EXCLUDE (kind, zone_name) FROM ({SCANNED_LINES}) WHERE kind = 'quotes'"
)

SCANNED_ZONES = f"""
SELECT file_id, row_no, year, semester, period, province, town_code, town, band, zone_code,
    zone_id, zone_name
FROM ({SCANNED_LINES}) WHERE kind = 'zones'"""

COLUMN_PROFILE = f"""
WITH {FIELD_CTES},
files AS (SELECT file_id FROM ({DATED_FILES}) WHERE kind = 'quotes' AND period IS NOT NULL),
filled AS (SELECT * FROM cells JOIN files USING (file_id) WHERE text IS NOT NULL),
named AS (SELECT name, count(*) AS n_files FROM header JOIN files USING (file_id) GROUP BY name)
SELECT name AS column_name, n_files, count(text) AS n_filled,
    (SELECT count(DISTINCT line_id) FROM filled) - count(text) AS n_null,
    count(DISTINCT text) AS n_distinct
FROM named LEFT JOIN filled USING (name) GROUP BY name, n_files"""

PARSE_AUDIT = f"""
WITH {FIELD_CTES},
widths AS (SELECT file_id, max(last_place) AS width FROM header GROUP BY file_id),
lines AS (
    SELECT file_id, line_id, count(*) AS n_fields,
        max(place) FILTER (text IS NOT NULL) AS last_filled,
        count(text) FILTER (
            name IN ('Compr_min', 'Compr_max', 'Loc_min', 'Loc_max') AND price IS NULL) AS n_bad
    FROM cells GROUP BY file_id, line_id)
SELECT file_id, count(line_id) AS n_lines, count(line_id) - count(last_filled) AS n_blank,
    count(last_filled) FILTER (n_fields < width) AS n_short,
    count(*) FILTER (last_filled > coalesce(width, 0)) AS n_long,
    coalesce(sum(n_bad), 0)::BIGINT AS n_bad_prices
FROM ({DATED_FILES}) LEFT JOIN widths USING (file_id) LEFT JOIN lines USING (file_id)
WHERE kind = 'quotes' GROUP BY file_id"""

IMPORTED_LINES = f"""
SELECT s.*, row_number() OVER (ORDER BY delivery_id, file_id, row_no) AS src_row
FROM ({SCANNED_LINES}) s JOIN release_files USING (file_id)
JOIN ({DELIVERY_STATUS}) USING (delivery_id) WHERE status = 'ok'"""

IMPORT_SUMMARY = f"""
WITH imported AS MATERIALIZED ({IMPORTED_LINES}),
quotations AS (SELECT * FROM imported WHERE kind = 'quotes')
SELECT period, count(*) FILTER (kind = 'quotes') AS n_quotes,
    count(*) FILTER (kind = 'zones') AS n_zones,
    count(*) FILTER (kind = 'quotes' AND {VALID_PREDICATE}) AS n_valid,
    sum(sale_min) FILTER (kind = 'quotes') AS sum_sale_min, split
FROM imported LEFT JOIN ({TEMPORAL_SPLIT}) USING (period) GROUP BY period, split"""

# Each territory's current files after all updates. Step 1 is the initial delivery, later steps
# are the updates, and ``held`` lists a territory's files after each step.
_CURRENT_FILES = f"""
WITH RECURSIVE files AS (
    SELECT *, dense_rank() OVER (PARTITION BY delivery_id ORDER BY update_no NULLS FIRST) AS step
    FROM ({DATED_FILES}) WHERE kind IS NOT NULL),
offers AS (
    SELECT delivery_id, step, list({{'id': file_id, 'kind': kind, 'period': period}}) AS offered,
        list(kind || coalesce(period, 0)) AS claims
    FROM files GROUP BY delivery_id, step),
states AS (
    SELECT delivery_id, 0::BIGINT AS step, offered[1:0] AS held FROM offers WHERE offers.step = 1
    UNION ALL
    SELECT delivery_id, step, CASE WHEN sound THEN trial ELSE held END
    FROM (
        SELECT o.delivery_id, o.step, held,
            offered || [f FOR f IN held IF NOT list_contains(claims, f.kind || f.period)] AS trial,
            [f.period // 10 * 2 + f.period % 10 FOR f IN trial IF f.kind = 'quotes'] AS run,
            len([f FOR f IN trial IF f.period IS NULL]) = 0 AND len(run) = list_unique(run)
                AND len(run) = list_max(run) - list_min(run) + 1 AS sound
        FROM states s JOIN offers o ON o.delivery_id = s.delivery_id AND o.step = s.step + 1))
SELECT unnest([f.id FOR f IN arg_max(held, step)]) AS file_id FROM states GROUP BY delivery_id"""

# CTEs that build ``held_rows``, the parsed rows of the current files.
_CURRENT_ROWS_CTES = f"""
all_files AS (
    SELECT * REPLACE ('r' || file_id AS file_id) FROM release_files
    UNION ALL BY NAME SELECT * REPLACE ('u' || file_id AS file_id) FROM update_files),
all_lines AS (
    SELECT * REPLACE ('r' || file_id AS file_id) FROM release_lines
    UNION ALL BY NAME SELECT * REPLACE ('u' || file_id AS file_id) FROM update_lines),
held_rows AS MATERIALIZED (
    WITH release_files AS (FROM all_files), release_lines AS (FROM all_lines)
    SELECT s.*, delivery_id
    FROM ({SCANNED_LINES}) s JOIN all_files USING (file_id) JOIN ({_CURRENT_FILES}) USING (file_id))"""

UPDATED_TERRITORIES = f"""
WITH {_CURRENT_ROWS_CTES},
quotations AS (SELECT * FROM held_rows WHERE kind = 'quotes')
SELECT delivery_id, period, count(*) FILTER (kind = 'quotes') AS n_quotes,
    count(*) FILTER (kind = 'zones') AS n_zones,
    count(*) FILTER (kind = 'quotes' AND {VALID_PREDICATE}) AS n_valid,
    sum(sale_min) FILTER (kind = 'quotes') AS sum_sale_min, split
FROM held_rows LEFT JOIN ({TEMPORAL_SPLIT}) USING (period) GROUP BY delivery_id, period, split"""

REVISED_RANGES = f"""
WITH {_CURRENT_ROWS_CTES},
first_rows AS (
    SELECT s.*, delivery_id FROM ({IMPORTED_LINES}) s JOIN release_files USING (file_id)),
sides AS (
    SELECT 'old' AS side, * EXCLUDE (file_id) FROM first_rows
    UNION ALL BY NAME SELECT 'new' AS side, * EXCLUDE (file_id) FROM held_rows),
ranges AS MATERIALIZED (
    SELECT side, delivery_id, period, zone_id, coalesce(type_code, 'NA') AS type_code,
        coalesce(cond, 'NA') AS cond, arg_max(sale_min, row_no) AS low,
        arg_max(sale_max, row_no) AS high
    FROM sides WHERE kind = 'quotes' AND zone_id IS NOT NULL AND {VALID_PREDICATE} GROUP BY ALL)
SELECT delivery_id, period, zone_id, type_code, cond,
    CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'withdrawn'
        ELSE 'repriced' END AS change,
    o.low AS old_min, o.high AS old_max, n.low AS new_min, n.high AS new_max,
    (n.low + n.high) / (o.low + o.high) - 1 AS relative_change
FROM (FROM ranges WHERE side = 'old') o
FULL JOIN (FROM ranges WHERE side = 'new') n USING (delivery_id, period, zone_id, type_code, cond)
WHERE o.low IS DISTINCT FROM n.low OR o.high IS DISTINCT FROM n.high"""
