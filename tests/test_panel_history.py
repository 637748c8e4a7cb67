"""Tests for reading, diffing and restoring panel versions. All prices are synthetic."""

import random

import pytest

from pricepanel import cli
from pricepanel.jobs.comparing import revised_quotations, revised_zones
from pricepanel.jobs.importing import import_deliveries
from pricepanel.operators.revisions import diff_quotations, diff_zones
from pricepanel.runtime.files import HadoopFileSystem
from pricepanel.sources.panel import Panel, PanelConflictError
from tests.builders import (
    make_quote,
    quote_line,
    make_quotes_df,
    semester,
    snapshot,
    make_snapshots_df,
    values,
    write_release,
)
from tests.comparison import assert_same_rows, collect_tuples


@pytest.fixture
def panel(spark, tmp_path):
    """Return a panel with two versions. Version 2 reprices 2020/2 and adds 2021/1."""
    panel = Panel(spark, str(tmp_path / "panel"))
    panel.replace(
        make_quotes_df(spark, make_quote(20201), make_quote(20202)),
        make_snapshots_df(spark, snapshot(20201)),
    )
    panel.load_periods(
        make_quotes_df(spark, make_quote(20202, 130.0), make_quote(20211))
    )
    return panel


def reference_revisions(old, new):
    def get_price_ranges(rows):
        return {
            (row["period"], row["zone_id"], "20", row["cond"] or "NA"): (
                sale_min,
                row["sale_max"],
            )
            for row in rows
            if row["zone_id"]
            and (sale_min := row["sale_min"])
            and 0 < sale_min <= row["sale_max"]
        }

    old = get_price_ranges(old)
    new = get_price_ranges(new)
    for key in old.keys() | new.keys():
        if key not in old:
            yield *key, "added", None, None, *new[key], None
        elif key not in new:
            yield *key, "withdrawn", *old[key], None, None, None
        elif old[key] != new[key]:
            yield *key, "repriced", *old[key], *new[key], sum(new[key]) / sum(
                old[key]
            ) - 1


def test_diff_quotations_matches_reference_implementation(spark):
    rng = random.Random(0)

    def make_random_quote():
        zone_id = rng.choice(
            [None, "HOT", "HOT", *(f"Z{rng.randrange(40)}" for _ in range(3))]
        )
        bounds = rng.choice([None, 0.0, 100.0, 100.0, 150.0, 900.0]), rng.choice(
            [200.0, 250.0]
        )
        cond = rng.choice([None, "NA", "OTTIMO"])
        return make_quote(
            semester(rng.randrange(3)), *bounds, zone_id=zone_id, cond=cond
        )

    old, new = ([make_random_quote() for _ in range(900)] for _ in range(2))
    actual = collect_tuples(
        diff_quotations(
            make_quotes_df(spark, *old).repartition(3), make_quotes_df(spark, *new)
        )
    )
    assert {row[4] for row in actual} == {"added", "withdrawn", "repriced"}
    assert_same_rows(actual, list(reference_revisions(old, new)))


def test_zone_is_amended_only_if_distinct_descriptions_differ(spark):
    def make_zones_df(*zones):
        return make_snapshots_df(
            spark, *(snapshot(20201, zone_id=z, zone_name=name) for z, name in zones)
        )

    old_df = make_zones_df(
        ("same", None), ("gone", "A"), ("twice", "A"), ("twice", "B"), (None, "A")
    )
    new_df = make_zones_df(
        ("same", None), ("same", None), ("new", "C"), ("twice", "A"), ("twice", "C")
    )
    columns = (
        "zone_id",
        "change",
        "n_dropped",
        "n_gained",
        "dropped.zone_name",
        "gained.zone_name",
    )
    assert values(diff_zones(old_df, new_df), *columns, by=["zone_id"]) == [
        ("gone", "withdrawn", 1, 0, "A", None),
        ("new", "added", 0, 1, None, "C"),
        ("twice", "amended", 1, 1, "B", "C"),
    ]


def test_version_diff_reads_only_rewritten_partitions(panel):
    revised_df = revised_quotations(panel.as_of(1), panel)
    assert values(revised_df, "period", "change") == [
        (20202, "repriced"),
        (20211, "added"),
    ]
    partitions = {path.split("/")[-2] for path in revised_df.inputFiles()}
    assert partitions == {"period=20202", "period=20211"}
    assert revised_zones(panel.as_of(1), panel).isEmpty()
    assert revised_quotations(panel, panel).isEmpty()


def test_version_diff_rejects_different_panels(spark, tmp_path):
    with pytest.raises(ValueError, match="one panel"):
        revised_quotations(Panel(spark, f"{tmp_path}/a"), Panel(spark, f"{tmp_path}/b"))


def test_restored_version_becomes_current_and_accepts_writes(spark, panel, tmp_path):
    files = set(tmp_path.rglob("*.parquet"))
    expected_splits = collect_tuples(panel.as_of(1).splits.read())
    panel.restore(1)
    assert set(tmp_path.rglob("*.parquet")) == files
    current_panel = Panel(spark, str(tmp_path / "panel"))
    assert values(current_panel.quotations.read(), "period", "sale_min") == [
        (20201, 100),
        (20202, 100),
    ]
    assert_same_rows(collect_tuples(current_panel.splits.read()), expected_splits)

    panel.load_periods(make_quotes_df(spark, make_quote(20201, 90.0)))
    assert values(panel.quotations.read(), "period", "sale_min") == [
        (20201, 90),
        (20202, 100),
    ]
    assert collect_tuples(panel.history()) == [
        (1, None, 2, 20201, 20202, [20201, 20202]),
        (2, None, 3, 20201, 20211, [20202, 20211]),
        (3, 1, 2, 20201, 20202, [20202, 20211]),
        (4, None, 2, 20201, 20202, [20201]),
    ]


def test_old_version_rejects_writes_and_listing_superseded_paths(spark, panel):
    with pytest.raises(PanelConflictError):
        panel.as_of(1).load_periods(make_quotes_df(spark, make_quote(20201)))
    with pytest.raises(PanelConflictError):
        panel.as_of(1).superseded()


def test_restore_rejects_unknown_or_deleted_version(panel, monkeypatch):
    with pytest.raises(FileNotFoundError, match="no complete version 7"):
        panel.restore(7)
    deleted_paths = tuple(panel.superseded())
    exists = HadoopFileSystem.exists
    monkeypatch.setattr(
        HadoopFileSystem,
        "exists",
        lambda fs, path: not path.startswith(deleted_paths) and exists(fs, path),
    )
    with pytest.raises(FileNotFoundError, match="cannot be restored"):
        panel.restore(1)
    assert panel.versions() == [1, 2]


def test_cli_reports_and_rolls_back_bad_update(spark, tmp_path):
    def run_cli(command, *options):
        return cli.run(spark, [command, f"--panel={tmp_path}/panel", *options])

    original_dir = write_release(tmp_path / "a", "A_VALORI.csv", 20201, quote_line())
    in_cents_dir = write_release(
        tmp_path / "b", "A_VALORI.csv", 20201, quote_line("10000", "20000")
    )
    for folder in original_dir, in_cents_dir:
        import_deliveries(
            spark, {1: folder}, f"{tmp_path}/panel", add=True, names={1: "north"}
        )

    assert values(run_cli("history"), "version") == [1, 2]
    assert run_cli("revisions", f"--out={tmp_path}/r").collect() == [
        ("north", 20201, "repriced", 1)
    ]
    assert run_cli("revisions", "--zones", f"--out={tmp_path}/z").isEmpty()
    assert values(run_cli("restore", "--version=1"), "version", "restores")[-1] == (
        3,
        1,
    )
    assert run_cli("revisions", "--since=1", f"--out={tmp_path}/none").isEmpty()
