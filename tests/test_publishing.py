"""Tests for edition publishing, the half-yearly refresh and the CLI. All releases are synthetic."""

import json
from datetime import date
from math import log

import pytest

from pricepanel import cli
from pricepanel.jobs import publishing
from pricepanel.jobs.cataloguing import load_catalog
from pricepanel.jobs.refresh import refresh
from pricepanel.ml.boosting import BoostingConfig
from pricepanel.ml.quantile import QuantileModel
from pricepanel.operators.calendar import Calendar
from pricepanel.plans import forecasts
from pricepanel.schema import APP_SELECTIONS
from pricepanel.sources.edition import CorruptEditionError, load_edition
from pricepanel.sources.panel import Panel
from pricepanel.sources.stored import StoredTable
from tests.builders import (
    ZONE_HEADER,
    make_constant_model_nodes,
    make_df,
    make_quote,
    quote_line,
    make_quotes_df,
    make_request,
    requests,
    semester,
    values,
    write_release,
)
from tests.comparison import assert_same_rows, collect_tuples

BUILD_DATE = date(2030, 1, 2)


@pytest.fixture(scope="module")
def model(spark):
    return QuantileModel.from_nodes(
        make_constant_model_nodes(spark, log(0.5), 0.0, log(2))
    )


def write_delivery(folder, n_periods):
    for step in range(n_periods):
        write_release(
            folder, f"{step}_VALORI.csv", semester(step), quote_line(100 + step, 201)
        )
    zone_line = "CITTÀ ALTA;B;B1;Z1;'OLD TOWN '"
    return {
        1: write_release(
            folder, "A_ZONE.csv", semester(0), zone_line, header=ZONE_HEADER
        )
    }


def test_refresh_publishes_three_files_and_rerun_replaces_them(spark, model, tmp_path):
    output_dir = str(tmp_path / "out")
    refresh(spark, write_delivery(tmp_path / "in", 2), model, output_dir)
    refresh(spark, write_delivery(tmp_path / "in", 3), model, output_dir, BUILD_DATE)

    edition = load_edition(spark, f"{output_dir}/edition")
    assert values(
        edition.estimates, "town", "est_min", "est_mid", "est_max", "last_period"
    ) == [("CITTÀ ALTA", 51, 152, 402, "2021/1")]
    assert values(edition.directory, "zone_name") == ["OLD TOWN"]
    assert tuple(edition.summary().first()) == (
        "2021/2",
        "2021/1",
        BUILD_DATE,
        1,
        1,
        152,
        1,
    )


def test_failed_refresh_preserves_previous_edition(spark, model, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "out")
    refresh(spark, write_delivery(tmp_path / "in", 2), model, output_dir)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(1).selectExpr("string(raise_error('stopped')) AS town")
        patch.setattr(publishing, "zone_directory", lambda snapshots: failing_df)
        refresh(spark, write_delivery(tmp_path / "in", 3), model, output_dir)
    assert (
        load_edition(spark, f"{output_dir}/edition").manifest.first().last_period
        == "2020/2"
    )

    refresh(spark, write_delivery(tmp_path / "in", 3), model, output_dir)
    assert (
        load_edition(spark, f"{output_dir}/edition").manifest.first().last_period
        == "2021/1"
    )


def test_panel_model_and_edition_are_published_together(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "out")

    def refresh_with_retraining(n_periods):
        deliveries = write_delivery(tmp_path / "in", n_periods)
        refresh(
            spark,
            deliveries,
            None,
            output_dir,
            settings=BoostingConfig(rounds=n_periods),
        )

    def get_published_state():
        return (
            len(Panel(spark, f"{output_dir}/panel").calendar().periods),
            QuantileModel.load(f"{output_dir}/model").settings.rounds,
            load_edition(spark, f"{output_dir}/edition").manifest.first().last_period,
        )

    def raise_error(*args):
        raise RuntimeError("stopped")

    refresh_with_retraining(4)
    for step in "train_quantile_model", "draft_forecast":
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(f"pricepanel.jobs.refresh.{step}", raise_error)
            refresh_with_retraining(5)
        assert get_published_state() == (4, 4, "2021/2")
    refresh_with_retraining(5)
    assert get_published_state() == (5, 5, "2022/1")


def test_incremental_refresh_adds_semester_to_existing_panel(spark, model, tmp_path):
    output_dir = str(tmp_path / "out")
    names = {1: "north"}
    refresh(spark, write_delivery(tmp_path / "in", 2), model, output_dir, names=names)
    update_dir = write_release(
        tmp_path / "update", "A_VALORI.csv", semester(2), quote_line()
    )
    edition = refresh(spark, {1: update_dir}, model, output_dir, names=names, add=True)
    assert edition.manifest.first().last_period == "2021/1"
    assert values(edition.directory, "zone_name") == ["OLD TOWN"]


def test_load_edition_rejects_manifest_mismatch(spark, model, tmp_path):
    edition = refresh(spark, write_delivery(tmp_path / "in", 2), model, str(tmp_path))
    (manifest_path,) = tmp_path.glob("edition/*/manifest.json")
    assert json.loads(manifest_path.read_text())["n_estimates"] == 1
    edition.estimates.write.parquet(
        str(manifest_path.parent / "estimates"), mode="append"
    )
    with pytest.raises(CorruptEditionError):
        load_edition(spark, str(tmp_path / "edition"))


def test_publishing_only_estimates_preserves_zone_directory(
    spark, awkward_dir, tmp_path
):
    forecasts.forecast_all(spark, awkward_dir, str(tmp_path))
    expected = collect_tuples(load_edition(spark, str(tmp_path)).directory)
    forecasts.lookup_estimates(spark, awkward_dir, str(tmp_path))
    assert expected
    assert_same_rows(
        collect_tuples(load_edition(spark, str(tmp_path)).directory), expected
    )


def test_draft_is_not_visible_until_published(spark, model, tmp_path):
    refresh(spark, write_delivery(tmp_path / "in", 2), model, str(tmp_path))
    edition_dir = str(tmp_path / "edition")
    quotes_df = make_quotes_df(spark, make_quote(20301), make_quote(20302))
    draft = publishing.draft_forecast(
        quotes_df, None, Calendar.of(quotes_df), model, edition_dir
    )
    assert load_edition(spark, edition_dir).manifest.first().last_period == "2020/2"
    draft.publish()
    assert load_edition(spark, edition_dir).manifest.first().last_period == "2030/2"


def test_single_period_is_imported_but_not_published(spark, model, tmp_path):
    assert (
        refresh(spark, write_delivery(tmp_path / "in", 1), model, str(tmp_path)) is None
    )
    assert (tmp_path / "panel").exists() and not (tmp_path / "edition").exists()


def test_retraining_saves_model_bundle_and_metrics(spark, tmp_path):
    deliveries = write_delivery(tmp_path / "in", 5)
    edition = refresh(
        spark, deliveries, None, str(tmp_path), settings=BoostingConfig(rounds=2)
    )
    assert values(edition.estimates, "est_min", "est_mid", "est_max") == [
        (105, 153, 201)
    ]
    assert (
        len(QuantileModel.load(str(tmp_path / "model")).ensembles.models["q50_mid"])
        == 3
    )
    metrics_df = StoredTable(spark, str(tmp_path / "metrics")).read()
    assert values(metrics_df, "split", "n", "coverage") == [
        ("test", 1, 1.0),
        ("val", 1, 1.0),
    ]


def test_cli_commands_run_end_to_end(spark, tmp_path):
    def run_cli(command, *folders, extra_args=()):
        options = [
            arg for name in folders for arg in (f"--{name}", str(tmp_path / name))
        ]
        return cli.run(spark, [command, *options, *extra_args])

    write_delivery(tmp_path / "deliveries", 5)
    requests(spark, make_request(town="città alta"), make_request()).write.parquet(
        str(tmp_path / "requests")
    )
    selection = dict(
        selection_id=1, town="CITTÀ ALTA", zone_code="B1", type_name="Flats"
    )
    selections_df = make_df(spark, [{**selection, "cond": "NORMALE"}], APP_SELECTIONS)
    selections_df.write.parquet(str(tmp_path / "selections"))

    assert run_cli("import", "deliveries", "panel").count() == 5
    assert run_cli("train", "panel", "model", extra_args=["--rounds=1"]).count() == 2
    baseline_df = run_cli(
        "train-baseline", "panel", extra_args=["--rounds=1", f"--model={tmp_path}/b"]
    )
    assert baseline_df.count() == 2
    changes_df = run_cli(
        "preview", "panel", "model", "edition", extra_args=[f"--out={tmp_path}/p"]
    )
    assert changes_df.collect() == [("appeared", 1)]
    assert (
        run_cli("forecast", "panel", "model", "edition").first().target_period
        == "2022/2"
    )
    catalog_df = run_cli(
        "catalog",
        "panel",
        "edition",
        extra_args=[f"--out={tmp_path}/c", "--town=città alta"],
    )
    assert values(catalog_df, "zone_code", "type_name", "n_estimates") == [
        ("B1", "Flats", 1)
    ]
    zone_options_df = load_catalog(spark, f"{tmp_path}/c").zone_options
    assert values(zone_options_df, "label") == ["B1 — fascia B — OLD TOWN"]
    statuses_df = run_cli("value", "panel", "model", "requests", "out")
    assert values(statuses_df, "status") == ["ok", "zone_not_found"]
    assert (
        run_cli("look-up", "edition", "selections", extra_args=[f"--out={tmp_path}/a"])
        .first()
        .found
    )
    assert (
        run_cli("refresh", "deliveries", "model", extra_args=[f"--out={tmp_path}/r"])
        .first()
        .n_estimates
    )
