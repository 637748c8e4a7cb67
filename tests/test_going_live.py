"""Tests for refresh acceptance checks, atomic commits and rollback. All releases are synthetic."""

import pytest

from pricepanel import cli
from pricepanel.jobs.acceptance import AcceptanceLimits, AcceptanceError
from pricepanel.jobs.refresh import refresh, rollback_refresh
from pricepanel.ml.boosting import BoostingConfig
from pricepanel.ml.quantile import QuantileModel
from pricepanel.runtime.files import HadoopFileSystem
from pricepanel.runtime.session import create_local_df
from pricepanel.schema import ESTIMATES
from pricepanel.sources.edition import load_edition
from pricepanel.sources.panel import Panel
from pricepanel.sources.stored import (
    Commit,
    NothingToRollBackError,
    CommitConflictError,
    VersionStore,
    roll_back_commit,
)
from tests.builders import (
    make_constant_model_nodes,
    make_df,
    quote_line,
    semester,
    values,
    write_release,
)


class OutputPair:
    """Two versioned outputs, ``a`` and ``b``, whose versions contain only a label."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)

    def versions(self, name, commit=None):
        return VersionStore(self.spark, f"{self.folder}/{name}", commit=commit)

    def write(self, names, label, commit=None):
        for name in names:
            with self.versions(name, commit).adding() as version:
                version.notes["label"] = label

    def commit(self, names, label):
        with Commit(self.spark, self.folder) as commit:
            self.write(names, label, commit)

    def undo(self):
        return roll_back_commit(self.spark, self.folder, f"{self.folder}/a")

    def live(self):
        latest_versions = (self.versions(name).newest() for name in "ab")
        return [version and version.notes["label"] for version in latest_versions]


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputPair(spark, tmp_path)


def write_territory_delivery(folder, prices, zone_id="Z1"):
    for period_index, price in enumerate(prices):
        line = quote_line(str(price), str(2 * price), zone_id)
        write_release(
            folder, f"{period_index}_VALORI.csv", semester(period_index), line
        )
    return str(folder)


def test_commit_publishes_nothing_on_concurrent_write_conflict(spark, outputs):
    outputs.commit("ab", "old")
    with pytest.raises(CommitConflictError), Commit(spark, outputs.folder) as commit:
        outputs.write("ab", "slow", commit)
        outputs.write("a", "other")
    assert outputs.live() == ["other", "old"]


def test_commit_rejects_draft_superseded_by_later_version(spark, outputs):
    draft = outputs.versions("a").begin()
    HadoopFileSystem(spark, outputs.folder).make_folder(draft.path)
    outputs.write("a", "other")
    with pytest.raises(CommitConflictError), Commit(spark, outputs.folder) as commit:
        outputs.write("b", "slow", commit)
        outputs.versions("a", commit).complete(draft)
    assert outputs.live() == ["other", None]


def test_rollback_reverts_one_commit_at_a_time_and_skips_reverted_commits(outputs):
    outputs.commit("a", "first")
    outputs.commit("ab", "second")
    assert outputs.undo() == [("a", 2, 1), ("b", 1, None)]
    assert outputs.live() == ["first", None]
    outputs.commit("ab", "third")
    assert outputs.live() == ["third", "third"]
    for expected in ["first", None], [None, None]:
        outputs.undo()
        assert outputs.live() == expected
    with pytest.raises(NothingToRollBackError):
        outputs.undo()


@pytest.mark.parametrize(
    ("changed", "refusal"), [("a", NothingToRollBackError), ("b", CommitConflictError)]
)
def test_rollback_fails_if_output_changed_after_commit(outputs, changed, refusal):
    outputs.commit("ab", "together")
    outputs.write(changed, "alone")
    labels_before = outputs.live()
    with pytest.raises(refusal):
        outputs.undo()
    assert outputs.live() == labels_before


def test_rollback_is_atomic(outputs, monkeypatch):
    def failing_write_json(fs, path, value):
        if "/b/" in path:
            raise RuntimeError("stopped")
        original_write_json(fs, path, value)

    outputs.commit("ab", "old")
    outputs.commit("ab", "new")
    original_write_json = HadoopFileSystem.write_json
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(HadoopFileSystem, "write_json", failing_write_json)
        outputs.undo()
    assert outputs.live() == ["new", "new"]
    outputs.undo()
    assert outputs.live() == ["old", "old"]


def test_edition_is_accepted_at_limits_and_rejected_above_them(spark):
    def estimates(**prices):
        base_row = dict(type_code="20", cond="NA")
        rows = [
            dict(base_row, zone_id=zone, est_mid=float(price))
            for zone, price in prices.items()
        ]
        return make_df(spark, rows, ESTIMATES)

    live_df = estimates(a=100, b=100, c=100, d=100)
    new_df = estimates(a=110, b=111, c=80, e=100)
    AcceptanceLimits(max_vanished=0.25, max_moved=0.5).accept_edition(live_df, new_df)
    AcceptanceLimits(max_vanished=0, max_moved=0).accept_edition(estimates(), new_df)
    with pytest.raises(
        AcceptanceError, match="2 of 4 series moved.*1 of 4 series vanished"
    ):
        AcceptanceLimits(max_vanished=0, max_moved=0.49).accept_edition(live_df, new_df)


def test_model_comparison_weights_mae_by_held_out_row_count(spark):
    def make_backtest_df(*splits):
        return create_local_df(spark, splits, "n long, mae double")

    live_df = make_backtest_df((9, 10.0), (1, 10.0))
    new_df = make_backtest_df((9, 10.0), (1, 60.0))
    AcceptanceLimits(max_error_ratio=1.5).accept_model(live_df, new_df)
    AcceptanceLimits(max_error_ratio=1).accept_model(
        make_backtest_df(), make_backtest_df()
    )
    with pytest.raises(AcceptanceError, match="error of 15"):
        AcceptanceLimits(max_error_ratio=1.4).accept_model(live_df, new_df)


@pytest.mark.parametrize(
    "limit", [{"max_moved": 5}, {"max_vanished": -1}, {"max_error_ratio": 0}]
)
def test_out_of_range_limits_raise_value_error(limit):
    with pytest.raises(ValueError):
        AcceptanceLimits(**limit)


def test_rejected_delivery_does_not_drop_territory_from_edition(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    model = QuantileModel.from_nodes(make_constant_model_nodes(spark))
    folders = {
        n: write_territory_delivery(tmp_path / f"in{n}", [100, 100], f"Z{n}")
        for n in (1, 2)
    }
    refresh(
        spark, folders, model, output_dir, limits=AcceptanceLimits(max_vanished=0.1)
    )
    write_release(folders[2], "late_VALORI.csv", None, quote_line())
    with pytest.raises(AcceptanceError, match="1 of 2 series vanished"):
        refresh(
            spark, folders, model, output_dir, limits=AcceptanceLimits(max_vanished=0.1)
        )

    panel = Panel(spark, f"{output_dir}/panel")
    assert values(
        load_edition(spark, f"{output_dir}/edition").estimates, "zone_id"
    ) == ["Z1", "Z2"]
    assert panel.quotations.read().count() == 4
    assert values(panel.deliveries.read(), "status") == ["bad_banner", "ok"]


def test_worse_model_is_rejected_and_can_be_rolled_back_if_forced(spark, tmp_path):
    def retrained(name, prices, rounds, **limits):
        folders = {1: write_territory_delivery(tmp_path / name, prices)}
        refresh(
            spark,
            folders,
            None,
            output_dir,
            settings=BoostingConfig(rounds),
            limits=AcceptanceLimits(**limits),
        )

    def get_live_state():
        return (
            len(Panel(spark, f"{output_dir}/panel").calendar().periods),
            QuantileModel.load(f"{output_dir}/model").settings.rounds,
            values(load_edition(spark, f"{output_dir}/edition").estimates, "est_mid"),
        )

    # Prices double in every training period and then plateau, so the new model overpredicts.
    output_dir = str(tmp_path / "out")
    boom_prices = [100, 200, 400, 800, 800, 800]
    retrained("calm", [100] * 5, 1, max_error_ratio=1.1)
    with pytest.raises(AcceptanceError, match="new model"):
        retrained("boom", boom_prices, 2, max_error_ratio=1.1)
    assert get_live_state() == (5, 1, [150])

    retrained("boom", boom_prices, 2)
    assert get_live_state() == (6, 2, [2400])
    report_df = cli.run(spark, ["roll-back", f"--out={output_dir}"])
    assert values(report_df, "output") == [
        "edition",
        "metrics",
        "model",
        "panel/manifest",
    ]
    assert get_live_state() == (5, 1, [150])

    rollback_refresh(spark, output_dir)
    assert not Panel(spark, f"{output_dir}/panel").exists()
    with pytest.raises(SystemExit, match="no commit"):
        cli.run(spark, ["roll-back", f"--out={output_dir}"])
