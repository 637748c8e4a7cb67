"""Tests for stored tables, incremental loads and the shared checkpoint directory."""

from itertools import permutations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricepanel.jobs import importing
from pricepanel.jobs.importing import upsert_corrections
from pricepanel.runtime.files import HadoopFileSystem
from pricepanel.runtime.workspace import (
    ScratchTable,
    materialize,
    ensure_checkpoint_dir,
    temporary_tables,
)
from pricepanel.sources.growing import CompactingTable
from pricepanel.sources.panel import Panel, PanelConflictError, PanelTable
from pricepanel.sources.stored import Commit, StoredTable, VersionStore
from tests.builders import (
    generate_quotes_df,
    make_quote,
    make_quotes_df,
    semester,
    values,
)
from tests.work import counted_work


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a [table]")).replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id")).append(spark.range(1))
    assert values(table.read(), "id") == [0, 10, 11, 12]
    assert values(original_df, "id") == [0, 1, 2]
    version_store = VersionStore(spark, str(tmp_path / "a [table]"))
    assert version_store.superseded() == [f"{version_store.root}/version=1"]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(99).selectExpr("if(id < 90, id, raise_error('stopped')) AS id")
        )
    assert values(table.read(), "id") == [0, 1, 2]
    assert values(table.replace(spark.range(1)).read(), "id") == [0]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "absent")).read()


def test_load_periods_overwrites_only_loaded_period_and_updates_splits(spark, tmp_path):
    panel = Panel(spark, str(tmp_path))
    panel.replace_quotations(
        make_quotes_df(spark, *(make_quote(semester(step)) for step in range(3)))
    )
    old_files = set(panel.quotations.read().inputFiles())
    old_splits_df = panel.splits.read()

    panel.load_periods(make_quotes_df(spark, make_quote(semester(3), 1.0)))
    for _ in range(2):
        panel.load_periods(
            make_quotes_df(
                spark, make_quote(semester(3), 7.0), make_quote(semester(3), None)
            )
        )

    assert old_files < set(panel.quotations.read().inputFiles())
    columns = ("n_rows", "sum_sale_min", "split_before", "split_after")
    assert values(panel.split_changes(old_splits_df), *columns, by=["period"])[2:] == [
        (1, 100.0, "val", "train"),
        (2, 7.0, None, "val"),
    ]


def periods_of(spark, n_periods):
    """Build quotation and zone snapshot DataFrames covering ``n_periods`` periods."""
    quotes_df = make_quotes_df(
        spark, *(make_quote(semester(step)) for step in range(n_periods))
    )
    return quotes_df, quotes_df.select("period", "zone_id")


def table_row_counts(panel):
    return [
        table.read().count()
        for table in (panel.quotations, panel.zone_snapshots, panel.splits)
    ]


@pytest.mark.parametrize("failing", ["quotations", "zone_snapshots", "splits"])
def test_failure_between_table_writes_leaves_panel_unchanged(
    spark, tmp_path, monkeypatch, failing
):
    Panel(spark, str(tmp_path)).replace(*periods_of(spark, 2))
    original_rewritten = PanelTable.rewritten

    def failing_rewritten(table, *args):
        if table.root.endswith(failing):
            raise RuntimeError("stopped")
        return original_rewritten(table, *args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(PanelTable, "rewritten", failing_rewritten)
        Panel(spark, str(tmp_path)).replace(*periods_of(spark, 3))
    panel = Panel(spark, str(tmp_path))
    assert table_row_counts(panel) == [2, 2, 2]
    assert {Path(path).name for path in panel.superseded()} == {"version=2"}
    panel.replace(*periods_of(spark, 3))
    assert table_row_counts(Panel(spark, str(tmp_path))) == [3, 3, 3]


def test_stale_panel_reads_its_snapshot_and_rejects_conflicting_write(spark, tmp_path):
    Panel(spark, str(tmp_path)).replace(*periods_of(spark, 2))
    stale_panel = Panel(spark, str(tmp_path))
    Panel(spark, str(tmp_path)).replace(*periods_of(spark, 3))
    assert table_row_counts(stale_panel) == [2, 2, 2]
    with pytest.raises(PanelConflictError):
        stale_panel.load_periods(periods_of(spark, 1)[0])
    assert table_row_counts(Panel(spark, str(tmp_path))) == [3, 3, 3]


@pytest.mark.parametrize(
    ("failing", "live"), [("commits/", 1), ("b/version=2/_COMPLETE", 2)]
)
def test_outputs_commit_atomically_when_manifest_is_written(
    spark, tmp_path, monkeypatch, failing, live
):
    def open_tables(commit=None):
        return [
            StoredTable(spark, f"{tmp_path}/{name}", commit=commit) for name in "ab"
        ]

    def failing_write_json(fs, path, value):
        if failing in path:
            raise RuntimeError("stopped")
        original_write_json(fs, path, value)

    for table in open_tables():
        table.replace(spark.range(1))
    original_write_json = HadoopFileSystem.write_json
    monkeypatch.setattr(HadoopFileSystem, "write_json", failing_write_json)
    with pytest.raises(RuntimeError, match="stopped"), Commit(
        spark, str(tmp_path)
    ) as commit:
        assert [
            table.replace(spark.range(2)).read().count()
            for table in open_tables(commit)
        ] == [2, 2]
        assert [table.read().count() for table in open_tables()] == [1, 1]
    assert [table.read().count() for table in open_tables()] == [live, live]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_upsert_is_order_independent_and_idempotent(spark, tmp_path, order):
    batches = [
        [make_quote(20201, 1.0, src_row=1), make_quote(20202, 2.0, src_row=2)],
        [make_quote(20201, 3.0, src_row=3), make_quote(20211, 4.0, src_row=4)],
        [make_quote(20202, -5.0, src_row=5)],
    ]
    for batch_index in (*order, order[0]):
        table = upsert_corrections(
            make_quotes_df(spark, *batches[batch_index]), str(tmp_path)
        )
    assert values(table.read(), "period", "sale_min") == [
        (20201, 3),
        (20202, 2),
        (20211, 4),
    ]


def test_upsert_shuffles_only_stored_rows_that_may_change(spark, tmp_path, monkeypatch):
    initial_rows = [make_quote(20201, 1.0, zone_id=f"Z{n}") for n in range(2000)]
    upsert_corrections(make_quotes_df(spark, *initial_rows), str(tmp_path))
    original_keep_last = importing.keep_last_per_period
    input_counts = []

    def spy_keep_last(df):
        input_counts.append(df.count())
        return original_keep_last(df)

    monkeypatch.setattr(importing, "keep_last_per_period", spy_keep_last)
    corrections = make_quote(20201, 2.0, src_row=5000), make_quote(
        20201, 3.0, zone_id="Z2", src_row=0
    )
    merged_df = upsert_corrections(
        make_quotes_df(spark, *corrections), str(tmp_path)
    ).read()
    assert values(merged_df.filter("sale_min != 1"), "zone_id", "sale_min") == [
        ("Z1", 2.0)
    ]
    assert merged_df.count() == 2000 and sum(input_counts) < 100


def test_repeated_upsert_scans_table_once_and_rewrites_nothing(spark, tmp_path):
    upsert_corrections(
        generate_quotes_df(spark, n_zones=2000, n_periods=1), str(tmp_path)
    )
    corrections_df = make_quotes_df(
        spark,
        make_quote(20201, src_row=5000),
        make_quote(20201, zone_id="NEW", src_row=5001),
    )
    metadata = upsert_corrections(corrections_df, str(tmp_path)).notes()
    with counted_work(spark) as metrics:
        table = upsert_corrections(corrections_df, str(tmp_path))
    assert metrics.read < 2100 and metrics.written < 100
    assert table.notes() == metadata and table.read().count() == 2001


def test_upsert_rewrites_only_partitions_with_newer_rows(spark, tmp_path):
    initial_rows = [make_quote(semester(step), 1.0, src_row=5) for step in range(3)]
    upsert_corrections(make_quotes_df(spark, *initial_rows), str(tmp_path))
    corrections = [
        make_quote(semester(step), 2.0, src_row=4 + step) for step in range(3)
    ]
    table = upsert_corrections(make_quotes_df(spark, *corrections), str(tmp_path))
    assert values(table.read(), "sale_min", by=["period"]) == [1, 1, 2]
    assert [path.name for path in tmp_path.glob("version=2/period=*")] == [
        "period=20211"
    ]


def test_upsert_handles_null_keys_duplicates_and_empty_batches(spark, tmp_path):
    batches = [
        [],
        [make_quote(20201, 1.0, cond=None), make_quote(20202, 1.0, src_row=None)],
        [make_quote(20201, 2.0, cond="NA", src_row=7)] * 2
        + [make_quote(20201, zone_id=None)],
        [make_quote(20202, 3.0, src_row=-1), make_quote(20211, 4.0, src_row=None)],
        [],
    ]
    for batch in batches:
        table = upsert_corrections(make_quotes_df(spark, *batch), str(tmp_path))
    assert values(table.read(), "period", "cond", "src_row", "sale_min") == [
        (20201, "NA", 7, 2.0),
        (20202, "NORMALE", -1, 3.0),
        (20211, "NORMALE", None, None),
    ]


def test_small_appends_have_bounded_write_amplification_and_version_count(
    spark, tmp_path, monkeypatch
):
    written_sizes = []
    original_complete = VersionStore.complete

    def spy_complete(version_store, version):
        written_sizes.append(version.notes["sizes"][-1])
        assert len(version.notes["folders"]) <= 12
        original_complete(version_store, version)

    def get_latest_per_key(df):
        return df.groupBy("key").agg(F.max("step").alias("step"))

    initial_df = spark.range(5000).selectExpr("id AS key", "0 AS step")
    CompactingTable(spark, str(tmp_path)).create(initial_df.schema)
    table = CompactingTable(spark, str(tmp_path), get_latest_per_key, keep_versions=3)
    table.add(initial_df)
    monkeypatch.setattr(VersionStore, "complete", spy_complete)
    expected = dict.fromkeys(range(5000), 0)
    for step in range(1, 51):
        table.add(
            spark.range(step % 40, 5000, 250, 1).selectExpr(
                "id AS key", f"{step} AS step"
            )
        )
        expected |= dict.fromkeys(range(step % 40, 5000, 250), step)
    assert dict(table.read().collect()) == expected
    assert sum(written_sizes) <= 3 * 50 * 20
    assert len(list(tmp_path.glob("version=*"))) <= 15
    # Version 1 is obsolete, but it is retained because a different writer created it.
    assert (tmp_path / "version=1").exists()


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(checkpoint_dir.as_uri()) for path in files)

    paths_before = set(checkpoint_dir.iterdir())
    with ScratchTable(spark.range(3), spark) as df:
        assert df.agg(F.sum("id")).first()[0] == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_nested_scope_keeps_only_last_table_until_outer_scope_exits(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("scratch-*"))
    with temporary_tables():
        with temporary_tables(keep_last=True):
            result_df = materialize(materialize(spark.range(3)).filter("id > 0"))
        assert (
            result_df.count() == 2
            and len(set(checkpoint_dir.glob("scratch-*")) - paths_before) == 1
        )
    assert set(checkpoint_dir.glob("scratch-*")) == paths_before


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
