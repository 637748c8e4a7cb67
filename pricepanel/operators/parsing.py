"""Parse the body lines of release files into typed rows.

Every operator takes a small ``files`` table, holding each file's banner and header, and a large
``lines`` table. Each header is resolved once to the indices of the required fields and joined to
the lines, so files with different layouts are parsed in one pass and without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    coalesce,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    transform,
    when,
)

from pricepanel.functions.prices import parse_price
from pricepanel.functions.text import is_blank_line, split_fields, stripped_fields
from pricepanel.operators.deliveries import filter_dated_files, parse_file_periods
from pricepanel.operators.joins import broadcast_if_small

# Mappings from output column names to the header names used in release files.
PLACE_FIELDS = {
    "province": "Prov",
    "town_code": "Comune_amm",
    "town": "Comune_descrizione",
    "band": "Fascia",
    "zone_code": "Zona",
    "zone_id": "LinkZona",
}
ZONE_FIELDS = {**PLACE_FIELDS, "zone_name": "Zona_Descr"}
TYPE_FIELDS = {"type_code": "Cod_Tip", "type_name": "Descr_Tipologia", "cond": "Stato"}
PRICE_FIELDS = {
    "sale_min": "Compr_min",
    "sale_max": "Compr_max",
    "rent_min": "Loc_min",
    "rent_max": "Loc_max",
}
QUOTE_FIELDS = {**PLACE_FIELDS, **TYPE_FIELDS, **PRICE_FIELDS}

DATE_COLUMNS = ("year", "semester", "period")
ORIGIN_COLUMNS = ("delivery_id", "file_id", "line_id")
MAX_STACKED_COLUMNS = 2000


def parse_quotes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each non-blank line of the dated quote files. ``lines`` may be a stream."""
    return _parse_lines(
        filter_dated_files(files, "quotes"), lines, QUOTE_FIELDS, prices=PRICE_FIELDS
    )


def parse_zones(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each non-blank line of the dated zone files into a zone row."""
    return _parse_lines(filter_dated_files(files, "zones"), lines, ZONE_FIELDS)


def find_undated_quote_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be loaded because their quote file specifies no period."""
    undated_files = parse_file_periods(files).filter(
        "kind = 'quotes' AND period IS NULL"
    )
    file_metadata = undated_files.select(
        "file_id", "delivery_id", "file_name", "banner_line"
    )
    return lines.join(broadcast_if_small(file_metadata), "file_id")


def audit_parsing(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the skipped, padded and truncated lines and unparseable prices per quote file."""
    quote_files = parse_file_periods(files).filter("kind = 'quotes'")
    header_positions = transform(
        _parse_header(), lambda name, index: when(name != "", index + 1)
    )
    layouts = quote_files.select(
        "file_id",
        coalesce(array_max(header_positions), lit(0)).alias("width"),
        _places(list(PRICE_FIELDS.values())),
    )
    extra_fields_expr = "array_join(slice(fields, width + 1, size(fields)), '')"
    prices = [_get_field(index) for index in range(len(PRICE_FIELDS))]
    is_unparseable = [(text != "") & isnull(parse_price(text)) for text in prices]
    counts = (
        lines.join(broadcast_if_small(layouts), "file_id")
        .withColumns(
            {
                "fields": stripped_fields("line_text"),
                "blank": is_blank_line("line_text"),
            }
        )
        .groupBy("file_id")
        .agg(
            count("*").alias("n_lines"),
            count_if("blank").alias("n_blank"),
            expr("count_if(NOT blank AND size(fields) < width) AS n_short"),
            expr(f"count_if({extra_fields_expr} != '') AS n_long"),
            sum(map(count_if, is_unparseable)).alias("n_bad_prices"),
        )
    )
    return quote_files.select("file_id").join(counts, "file_id", "left").fillna(0)


def extract_raw_fields(
    files: DataFrame, lines: DataFrame, fields: dict[str, str]
) -> DataFrame:
    """Extract the ``raw`` text of ``fields`` from all quote files, one row per line and field."""
    quote_files = parse_file_periods(files).filter("kind = 'quotes'")
    layouts = quote_files.select("file_id", _places(list(fields.values())))
    return (
        lines.join(broadcast_if_small(layouts), "file_id")
        .withColumn("fields", split_fields("line_text"))
        .select(
            "line_id",
            *(_get_field(index).alias(column) for index, column in enumerate(fields)),
        )
        .unpivot("line_id", list(fields), "field", "raw")
    )


def count_header_columns(files: DataFrame) -> DataFrame:
    """Count the dated quote files whose header contains each ``column_name``."""
    column_name = explode(array_distinct(array_remove(_parse_header(), "")))
    header_columns = filter_dated_files(files, "quotes").select(
        column_name.alias("column_name")
    )
    return header_columns.groupBy("column_name").agg(count("*").alias("n_files"))


def build_column_mapping(
    header_columns: DataFrame, max_columns: int = MAX_STACKED_COLUMNS
) -> dict[str, str]:
    """Map a unique column name to each header name from :func:`count_header_columns`.

    Header names are case-sensitive and Spark column names are not, so collisions are resolved by
    appending underscores. Raises ``ValueError`` if there are more than ``max_columns`` names,
    since the table would be too wide.
    """
    header_rows = header_columns.select("column_name").limit(max_columns + 1).collect()
    if len(header_rows) > max_columns:
        raise ValueError(f"the headers name more than {max_columns} columns")
    column_mapping = {}
    used_names = {*ORIGIN_COLUMNS, *DATE_COLUMNS, "version"}
    for header in sorted(row.column_name for row in header_rows):
        column = header
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        column_mapping[column] = header
    return column_mapping


def union_releases(
    files: DataFrame, lines: DataFrame, column_mapping: dict[str, str]
) -> DataFrame:
    """Union the dated quote files by header name, as strings, per :func:`build_column_mapping`."""
    return _parse_lines(filter_dated_files(files, "quotes"), lines, column_mapping)


def profile_columns(
    releases: DataFrame, header_columns: DataFrame, column_mapping: dict[str, str]
) -> DataFrame:
    """Add non-null, null and distinct counts from ``releases`` to :func:`count_header_columns`."""
    values = array(
        *("`{}`".format(column.replace("`", "``")) for column in column_mapping)
    )
    headers = lit(list(column_mapping.values())).cast("array<string>")
    profile = (
        releases.select(
            posexplode(values.cast("array<string>")).alias("place", "value")
        )
        .groupBy("place", "value")
        .count()
        .groupBy(get(headers, "place").alias("column_name"))
        .agg(
            expr("sum(count) FILTER (WHERE value IS NOT NULL) AS n_filled"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS n_null"),
            count("value").alias("n_distinct"),
        )
    )
    return header_columns.join(profile, "column_name", "left").fillna(0)


def _parse_lines(
    files: DataFrame,
    lines: DataFrame,
    fields: dict[str, str],
    prices: Sequence[str] = (),
) -> DataFrame:
    layouts = files.select(
        "file_id", "delivery_id", *DATE_COLUMNS, _places(list(fields.values()))
    )
    parsed_columns = [
        (
            parse_price(_get_field(index))
            if column in prices
            else _get_text_field(index)
        ).alias(column)
        for index, column in enumerate(fields)
    ]
    lineage_columns = [column for column in lines.columns if column != "line_text"]
    return (
        lines.filter(~is_blank_line("line_text"))
        .join(broadcast_if_small(layouts), "file_id")
        .withColumn("fields", stripped_fields("line_text"))
        .select("delivery_id", *lineage_columns, *DATE_COLUMNS, *parsed_columns)
    )


def _parse_header() -> Column:
    return stripped_fields("header_line")


def _places(headers: list[str]) -> Column:
    """Return the zero-based index of each header name's first occurrence, or -1 if absent."""
    header_names = lit(headers).cast("array<string>")
    indices = transform(
        header_names, lambda name: array_position(_parse_header(), name) - 1
    )
    return indices.cast("array<int>").alias("places")


def _get_field(index: int) -> Column:
    return expr(f"get(fields, places[{index}])")


def _get_text_field(index: int) -> Column:
    return nullif(_get_field(index), lit(""))
