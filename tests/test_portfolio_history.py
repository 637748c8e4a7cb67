"""Tests that portfolio history shuffles few rows, even with hot keys. All data is synthetic."""

import pytest
from pyspark.sql.functions import broadcast

from pricepanel.operators import joins
from pricepanel.operators.calendar import Calendar
from pricepanel.operators.portfolios import (
    forward_fill_prices,
    compute_portfolio_value_history,
)
from pricepanel.runtime.session import create_local_df
from tests.builders import generate_quotes_df, make_quote, make_quotes_df, semester
from tests.comparison import assert_same_rows, collect_tuples
from tests.work import counted_work

CALENDAR = Calendar(tuple(map(semester, range(20))))
HOLDINGS_SCHEMA = """
    portfolio_id long, zone_id string, type_code string, cond string, n_properties long,
    area double"""


def generate_holdings_df(spark, portfolio_id_expr):
    return spark.range(0, 1000, numPartitions=8).selectExpr(
        f"{portfolio_id_expr} AS portfolio_id",
        "concat('Z', id) AS zone_id",
        "'20' AS type_code",
        "'NORMALE' AS cond",
        "1L AS n_properties",
        "double(id + 1) AS area",
    )


def test_forward_fill_shuffles_once_with_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000, raising=False)
    with counted_work(spark) as planning_metrics:
        prices_df = forward_fill_prices(
            generate_quotes_df(spark, n_zones=1000, n_periods=20), CALENDAR
        )
    with counted_work(spark) as metrics:
        assert len(prices_df.collect()) == 1000
    assert (
        planning_metrics.shuffled + metrics.shuffled < 22_000
        and metrics.largest_task < 2000
    )


def test_hot_series_is_deduplicated_before_shuffle(spark, monkeypatch):
    quotes_df = generate_quotes_df(spark, n_zones=100, n_periods=20, n_repeats=8000)
    expected = collect_tuples(forward_fill_prices(quotes_df, CALENDAR))
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000, raising=False)
    with counted_work(spark) as metrics:
        assert_same_rows(
            collect_tuples(forward_fill_prices(quotes_df, CALENDAR)), expected
        )
    assert metrics.shuffled < 4000


@pytest.mark.parametrize(
    "portfolio", ["id % 100", "if(id % 10 = 0, id, 1)"], ids=["even", "hot"]
)
def test_holdings_are_shuffled_before_exploding_by_period(spark, configure, portfolio):
    prices_df = forward_fill_prices(
        generate_quotes_df(spark, n_zones=1000, n_periods=20), CALENDAR
    ).checkpoint()
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    holdings_df = generate_holdings_df(spark, portfolio)
    history_df = compute_portfolio_value_history(
        holdings_df, broadcast(prices_df), CALENDAR
    )
    with counted_work(spark) as metrics:
        assert sum(row.n_priced for row in history_df.collect()) == 20_000
    assert metrics.shuffled < 10_000 and metrics.largest_task < 900


@pytest.mark.parametrize("rows_per_task", [1000, 4], ids=["ordinary", "hot"])
def test_handles_null_keys_duplicates_and_invalid_prices(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task, raising=False)
    calendar = Calendar((20201, 20202))
    quotes_df = make_quotes_df(
        spark,
        make_quote(20201, 1.0, 1.0),
        *[make_quote(20201, 2.0, 4.0, src_row=99)] * 2,
        make_quote(20202, None),
        make_quote(20202, zone_id=None),
        make_quote(20202, type_code=None),
        make_quote(20202, 5.0, 5.0, zone_id="Z2", cond=None),
    )
    holding_rows = [
        (1, "Z1", "20", "NORMALE", 2, 10.0),
        (1, "Z2", "20", "NA", 1, 1.0),
        (None, "Z2", "20", "NA", 1, 2.0),
        (2, None, "20", "NORMALE", 1, 1.0),
        (2, "Z1", None, "NORMALE", 1, 1.0),
        (2, "Z3", "20", "NORMALE", 1, 1.0),
    ]

    def collect_history(holding_rows, quotes_df):
        holdings_df = create_local_df(spark, holding_rows, HOLDINGS_SCHEMA)
        return collect_tuples(
            compute_portfolio_value_history(
                holdings_df, forward_fill_prices(quotes_df, calendar), calendar
            )
        )

    expected = [
        (1, 20201, 2, 0, 10.0, 30.0),
        (1, 20202, 3, 2, 11.0, 35.0),
        (None, 20202, 1, 0, 2.0, 10.0),
    ]
    assert_same_rows(collect_history(holding_rows, quotes_df), expected)
    assert (
        collect_history([], quotes_df)
        == collect_history(holding_rows, make_quotes_df(spark))
        == []
    )
