"""Pre-import validation of a *delivery*, which is one folder of release files.

Validation needs only each file's name and first line, so an invalid delivery is rejected before
any data rows are read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    isnotnull,
    rank,
    when,
)

from pricepanel.functions.periods import (
    banner_period,
    period_from_ordinal,
    period_label,
    period_ordinal,
    period_semester,
    period_year,
)
from pricepanel.operators.joins import broadcast_if_small
from pricepanel.operators.ranking import add_row_numbers

# File name suffix for each kind of release file. Other files are ignored.
FILE_SUFFIXES = {"quotes": "_VALORI.csv", "zones": "_ZONE.csv"}


def parse_file_periods(files: DataFrame) -> DataFrame:
    """Parse ``kind`` from the file name, and ``period``, ``year`` and ``semester`` from the banner."""
    kind_cases = (
        when(col("file_name").endswith(suffix), kind)
        for kind, suffix in FILE_SUFFIXES.items()
    )
    parsed = files.withColumns(
        {"kind": coalesce(*kind_cases), "period": banner_period("banner_line")}
    )
    return parsed.withColumns(
        {"year": period_year("period"), "semester": period_semester("period")}
    )


def filter_dated_files(files: DataFrame, kind: str) -> DataFrame:
    """Return the files of the given kind whose banner contains a parseable period."""
    return parse_file_periods(files).filter((col("kind") == kind) & isnotnull("period"))


def count_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``n_lines``, the number of data lines in each file."""
    line_counts = lines.groupBy("file_id").agg(count("*").alias("n_lines"))
    return files.join(line_counts, "file_id", "left").fillna(0, ["n_lines"])


def validate_deliveries(files: DataFrame) -> DataFrame:
    """Return one row per delivery, with ``status`` set to ``ok`` or the first validation error.

    Quote files must cover consecutive semesters with no gaps or duplicates. Zone files only need
    a parseable banner.
    """
    quote_period = "if(kind = 'quotes', period, NULL)"
    delivery_stats = (
        parse_file_periods(files)
        .groupBy("delivery_id")
        .agg(
            expr("count_if(kind = 'quotes') AS n_quote_files"),
            expr("count_if(kind = 'zones') AS n_zone_files"),
            expr(f"count({quote_period}) AS n_dated"),
            expr(f"size(collect_set({quote_period})) AS n_periods"),
            expr(f"min({quote_period}) AS first_period"),
            expr(f"max({quote_period}) AS last_period"),
            expr("count_if(kind = 'zones' AND period IS NULL) AS n_undated_zones"),
        )
    )
    n_expected_periods = (
        period_ordinal("last_period") - period_ordinal("first_period") + 1
    )
    status = (
        when(expr("n_quote_files = 0"), "no_quote_files")
        .when(expr("n_dated < n_quote_files"), "bad_banner")
        .when(col("n_periods") < n_expected_periods, "missing_period")
        .when(expr("n_periods < n_dated"), "duplicate_period")
        .when(expr("n_undated_zones > 0"), "bad_zone_banner")
        .otherwise("ok")
    )
    return delivery_stats.withColumn("status", status).select(
        "delivery_id",
        "status",
        "n_quote_files",
        "n_zone_files",
        "first_period",
        "last_period",
    )


def drop_superseded_files(files: DataFrame) -> DataFrame:
    """Keep the files with the highest ``delivery_id`` per ``delivery``, kind and period.

    Expects the output of :func:`parse_file_periods`. Already stored files have a null id, so they
    are treated as the oldest.
    """
    latest_first = Window.partitionBy("delivery", "kind", "period").orderBy(
        desc("delivery_id")
    )
    return (
        files.withColumn("rank", rank().over(latest_first))
        .filter("rank = 1")
        .drop("rank")
    )


def find_missing_periods(files: DataFrame) -> DataFrame:
    """Find semesters with no quote file between each delivery's first and last quote period."""
    gaps_sql = "explode(array_except(sequence(array_min(claimed), array_max(claimed)), claimed))"
    return (
        filter_dated_files(files, "quotes")
        .groupBy("delivery_id")
        .agg(collect_set(period_ordinal("period")).alias("claimed"))
        .withColumn("gap", expr(gaps_sql))
        .select("delivery_id", period_from_ordinal(col("gap")).alias("period"))
        .withColumn("label", period_label("period"))
    )


def find_duplicate_periods(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find semesters with multiple quote files in a delivery, and flag whether the files match.

    The comparison is exact and avoids a pairwise self-join: files match if their headers are
    equal and every line number appears in all of them with the same text.
    """
    period_keys = ["delivery_id", "period"]
    quote_files = filter_dated_files(files, "quotes")
    duplicate_periods = (
        quote_files.groupBy(*period_keys)
        .agg(
            count("*").alias("n_files"),
            expr("array_join(sort_array(collect_list(file_name)), ',') AS file_names"),
            expr("min(header_line) = max(header_line) AS same_header"),
        )
        .filter("n_files > 1")
    )
    candidate_files = quote_files.join(
        duplicate_periods.filter("same_header"), period_keys
    ).select("file_id", *period_keys)
    candidate_lines = lines.join(broadcast_if_small(candidate_files), "file_id")
    min_line_counts = (
        add_row_numbers(candidate_lines, ["file_id"], ["line_id"])
        .groupBy(*period_keys, "position", "line_text")
        .count()
        .groupBy(*period_keys)
        .agg(F.min("count").alias("fewest_copies"))
    )
    return duplicate_periods.join(min_line_counts, period_keys, "left").selectExpr(
        *period_keys,
        "n_files",
        "file_names",
        "same_header AND coalesce(fewest_copies = n_files, true) AS same_content",
    )
