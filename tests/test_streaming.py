"""Streams give the batch result whatever the order of arrival, and across restarts."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricepanel.plans import streams, streams_sql
from pricepanel.plans.releases_sql import DATED_FILES
from pricepanel.sources import tables
from pricepanel.sources.stored import StoredTable
from pricepanel.streaming.registers import SeriesState
from pricepanel.streaming.releases import ReleaseIngest
from pricepanel.streaming.requests import deduplicate_requests
from pricepanel.streaming.sinks import start
from tests.builders import make_quote, make_quotes_df, values
from tests.comparison import assert_matches_sql

STREAMS = {
    streams.stream_release_ingest: ("release_lines", streams_sql.INGEST_SUMMARY),
    streams.stream_series_state: ("quotations", streams_sql.SERIES_STATE),
    streams.stream_province_trend: ("quotations", streams_sql.RUNNING_PROVINCE_TREND),
    streams.stream_zone_upsert: ("zone_snapshots", streams_sql.ZONE_REGISTER),
    streams.stream_value_requests: (
        "valuation_requests",
        streams_sql.ANSWERED_REQUESTS,
    ),
    streams.stream_daily_outcomes: ("valuation_requests", streams_sql.DAILY_OUTCOMES),
}


def delete_last_checkpoint_commit(out_dir):
    """Leave the checkpoints as if the stream had stopped just after writing its last batch."""
    for commits in Path(out_dir).rglob("commits"):
        last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink(missing_ok=True)
    return last


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_shuffled_batches_restarts_and_a_repeated_batch_change_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(tables, "BYTES_PER_BATCH", 1)
    name, sql = STREAMS[query]
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    shutil.copytree(awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{name}.*"))
    arrivals = data_dir / f"{name}.parquet"
    arrivals.mkdir()
    table = pq.read_table(f"{awkward_dir}/{name}.parquet")
    order = random.Random(1).sample(range(table.num_rows), table.num_rows)

    def run_after_arrival_of(*batches):
        for batch in batches:
            pq.write_table(table.take(order[batch::4]), arrivals / f"{batch}.parquet")
        return query(spark, str(data_dir), out_dir)

    run_after_arrival_of(0, 1, 2)
    assert delete_last_checkpoint_commit(out_dir) == 2
    assert_matches_sql(run_after_arrival_of(3), sql, awkward_dir)


def test_lines_of_undated_quote_files_are_set_aside(spark, small_dir, tmp_path):
    streams.stream_release_ingest(spark, small_dir, str(tmp_path))
    aside = (
        ReleaseIngest(spark, str(tmp_path))
        .undated_lines()
        .select("line_id", "line_text")
    )
    sql = f"""
        SELECT line_id, line_text FROM release_lines JOIN ({DATED_FILES}) USING (file_id)
        WHERE kind = 'quotes' AND period IS NULL"""
    assert not aside.isEmpty()
    assert_matches_sql(aside, sql, small_dir)


def test_a_late_correction_writes_only_its_own_series(spark, tmp_path):
    state = SeriesState(spark, str(tmp_path / "out"))

    def arrive(*rows):
        make_quotes_df(spark, *rows).write.parquet(
            str(tmp_path / "quotations.parquet"), mode="append"
        )
        state.start(
            tables.stream_table(spark, str(tmp_path), "quotations")
        ).awaitTermination()
        return set(
            StoredTable(spark, str(tmp_path / "out" / "series")).read().inputFiles()
        )

    before = arrive(
        *(make_quote(p, zone_id=f"Z{n}") for n in range(50) for p in (20202, 20211))
    )
    after = arrive(
        make_quote(20202, 7.0, src_row=900), make_quote(20201, 8.0, src_row=901)
    )
    assert before < after and spark.read.parquet(*after - before).count() == 1
    corrected = state.read().filter("zone_id = 'Z1'")
    assert values(corrected, "last_period", "prev_period", "prev_min") == [
        (20211, 20202, 7.0)
    ]


def test_the_state_of_a_request_stream_holds_only_ids(spark, awkward_dir, tmp_path):
    writer = deduplicate_requests(
        tables.stream_table(spark, awkward_dir, "valuation_requests")
    )
    start(writer.format("noop"), str(tmp_path)).awaitTermination()
    for operator in 0, 1:
        state = spark.read.load(
            str(tmp_path), "statestore", operatorId=operator
        ).first()
        assert set(state.key.asDict()) <= {"request_id", "read_by"} and not any(
            state.value
        )
