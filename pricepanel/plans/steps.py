"""Individual job steps exposed as queries, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from pricepanel.functions import periods, prices, text
from pricepanel.operators import calendar, features, parsing, quotes, serving, valuation
from pricepanel.operators.calendar import Calendar, Timeline
from pricepanel.plans import inputs
from pricepanel.plans.inputs import quotations, zone_snapshots
from pricepanel.runtime.workspace import new_scratch_path
from pricepanel.schema import MAX_LAG_GAP, OBSERVATION_COLUMNS, SERIES_KEY
from pricepanel.sources.panel import Panel


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote file strings that cleaning changes, with their cleaned values and counts."""
    fields = parsing.PLACE_FIELDS | parsing.TYPE_FIELDS
    raw_df = parsing.extract_raw_fields(*inputs.read_archive(spark, data_dir), fields)
    counts_df = raw_df.groupBy("field", "raw").agg(count("*").alias("n_lines"))
    cleaned_df = counts_df.withColumn("cleaned", text.clean_text("raw"))
    return cleaned_df.filter("cleaned IS DISTINCT FROM raw")


def parse_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct price strings in quote files, with their counts and parsed values."""
    raw_df = parsing.extract_raw_fields(
        *inputs.read_archive(spark, data_dir), parsing.PRICE_FIELDS
    )
    counts_df = raw_df.dropna().groupBy("field", "raw").agg(count("*").alias("n_lines"))
    return counts_df.withColumn("price", prices.parse_price(text.strip("raw")))


def clean_zone_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct zone name with the cleaned form used for publishing."""
    names_df = zone_snapshots(spark, data_dir).select("zone_name").dropna().distinct()
    return names_df.withColumn("cleaned", text.clean_zone_name("zone_name"))


def write_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the quotation and zone tables as a panel and return a summary per period."""
    panel = Panel(spark, out_dir or new_scratch_path(spark, "panel"))
    tables = quotations(spark, data_dir), zone_snapshots(spark, data_dir)
    panel.replace(*(table.hint("rebalance", "period") for table in tables))
    return panel.summary()


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, valid rows and provinces in each period."""
    return calendar.count_by_period(quotations(spark, data_dir))


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, semester and label of each distinct period."""
    return _get_distinct_periods(spark, data_dir).withColumns(
        {
            "year": periods.period_year("period"),
            "semester": periods.period_semester("period"),
            "label": periods.period_label("period"),
        }
    )


def next_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's latest quoted period and its next expected period."""
    latest_df = (
        quotations(spark, data_dir)
        .groupBy("province")
        .agg(F.max("period").alias("period"))
    )
    return latest_df.withColumn("next_period", periods.next_period("period"))


def latest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest five periods, which form the forecast's lookback window."""
    return (
        _get_distinct_periods(spark, data_dir)
        .orderBy(desc("period"))
        .limit(MAX_LAG_GAP + 1)
    )


def period_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quotation's index in the calendar of observed periods."""
    quotes_df = quotations(spark, data_dir)
    return quotes_df.select(
        "src_row", "period", Calendar.of(quotes_df).index().alias("period_idx")
    )


def attach_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all quotations, including invalid ones, with their period's train/val/test split."""
    quotes_df = quotations(spark, data_dir)
    return calendar.attach_split(quotes_df, Timeline.of(quotes_df))


def select_split(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Return the quotations in the given split."""
    quotes_df = quotations(spark, data_dir)
    return calendar.select_split(quotes_df, Timeline.of(quotes_df), split)


def fill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotations, filling null categories with the placeholder the models use."""
    return quotes.fill_categories(quotations(spark, data_dir))


def log_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-transformed price range of each valid quotation."""
    log_df = quotes.add_log_measures(
        quotes.filter_valid_quotes(quotations(spark, data_dir))
    )
    return log_df.select("src_row", *features.LEVEL_COLUMNS, "log_width")


def province_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log midpoint per province and period."""
    return features.compute_province_index(
        features.average_duplicates(quotations(spark, data_dir))
    )


def momentum_and_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's previous period, the gap since it, and the lagged price change."""
    quotes_df = quotations(spark, data_dir)
    lagged_df = features.add_lag_features(features.average_duplicates(quotes_df))
    momentum_df = features.add_momentum_and_gap(
        lagged_df, Calendar.of(quotes.filter_valid_quotes(quotes_df))
    )
    return momentum_df.select(*OBSERVATION_COLUMNS, "lag1_period", "lag_gap", "delta1")


def fresh_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations whose previous quotation is recent enough for training."""
    return features.filter_fresh_rows(momentum_and_gap(spark, data_dir)).drop("delta1")


def attach_lagged_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lagged province trend to every observation, including first and stale ones."""
    quotes_df = quotations(spark, data_dir)
    observations_df = features.average_duplicates(quotes_df)
    trend_df = features.add_province_trend(
        features.compute_province_index(observations_df)
    )
    with_trend_df = features.attach_lagged_trend(
        observations_df, trend_df, Timeline.of(quotes_df)
    )
    return with_trend_df.select(*OBSERVATION_COLUMNS, "delta_prov")


def recent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent quotations that are eligible as forecast input."""
    quotes_df = quotations(spark, data_dir)
    return serving.filter_recent_quotes(quotes_df, Calendar.of(quotes_df))


def keep_last_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate recent quotations, keeping the last source row per series and period."""
    columns = (*SERIES_KEY, "period", "src_row", "sale_min", "sale_max")
    return quotes.keep_last_per_period(recent_quotes(spark, data_dir).select(*columns))


def attach_current_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the current province trend to each recently quoted series."""
    quotes_df = quotations(spark, data_dir)
    period_calendar = Calendar.of(quotes_df)
    series_df = serving.get_last_two_quotes(quotes_df, period_calendar)
    with_trend_df = serving.attach_current_trend(
        series_df, serving.build_trend_lookup(quotes_df, period_calendar)
    )
    return with_trend_df.select(*SERIES_KEY, "province", "delta_prov")


def restore_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's forecast price per series, before bound ordering and rounding."""
    period_calendar, model = inputs.load_calendar_and_model(spark, data_dir)
    features_df = serving.build_next_period_features(
        quotations(spark, data_dir), period_calendar
    )
    price_cols = {
        t.name: prices.price_from_log_change(col(t.anchor), col(t.name))
        for t in model.targets
    }
    return (
        model.ensembles.predict(features_df)
        .withColumns(price_cols)
        .select(*SERIES_KEY, *price_cols)
    )


def order_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' ordered forecast bounds and a flag for quantile crossing."""
    lower, upper = prices.order_interval(col("q10_min"), col("q90_max"))
    return restore_level(spark, data_dir).select(
        *SERIES_KEY,
        lower.alias("est_min"),
        upper.alias("est_max"),
        expr("q10_min > q90_max AS crossed")
    )


def property_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total property values for successfully valued requests with a nonzero floor area."""
    requests_df = inputs.valuation_requests(spark, data_dir).filter("area != 0")
    valuations_df = valuation.value_properties(
        requests_df, *inputs.load_market_and_model(spark, data_dir)
    )
    value_columns = ("value_min", "value_mid", "value_max")
    return valuations_df.filter("status = 'ok'").select(
        "request_id", "area", *value_columns
    )


def _get_distinct_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotations(spark, data_dir).select("period").distinct()
