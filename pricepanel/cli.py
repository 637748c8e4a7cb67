"""Command-line interface for the batch jobs. Run ``python -m pricepanel --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, upper

from pricepanel.jobs import training
from pricepanel.jobs.acceptance import AcceptanceLimits, AcceptanceError
from pricepanel.jobs.cataloguing import publish_catalog
from pricepanel.jobs.comparing import revised_quotations, revised_zones
from pricepanel.jobs.importing import NoValidDeliveriesError, import_deliveries
from pricepanel.jobs.publishing import draft_forecast, publish_forecast
from pricepanel.jobs.refresh import refresh, rollback_refresh
from pricepanel.ml import baseline, quantile
from pricepanel.ml.boosting import BoostingConfig
from pricepanel.ml.quantile import QuantileModel
from pricepanel.operators.calendar import Timeline
from pricepanel.operators.estimates import diff_editions, lookup_estimates
from pricepanel.operators.features import build_training_features
from pricepanel.operators.valuation import Market, value_properties
from pricepanel.runtime.session import build_session
from pricepanel.runtime.workspace import materialize
from pricepanel.schema import APP_SELECTIONS, VALUATION_REQUESTS
from pricepanel.sources.edition import (
    empty_edition,
    load_edition_or_empty,
    load_edition,
)
from pricepanel.sources.panel import Panel
from pricepanel.sources.stored import NothingToRollBackError, CommitConflictError

_OPTIONS = {
    "deliveries": dict(
        nargs="+", help="folders of release files; later ones win over earlier"
    ),
    "panel": dict(help="folder of the stored quotation, zone and split tables"),
    "model": dict(help="folder of the saved model"),
    "edition": dict(help="folder of the published estimates"),
    "requests": dict(help="Parquet table of valuation requests"),
    "selections": dict(help="Parquet table of selections made in the app"),
    "out": dict(help="folder for the result"),
}


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate deliveries and rebuild the panel from the valid ones."""
    folders, names = _get_delivery_folders_and_names(args)
    return import_deliveries(spark, folders, args.panel, args.add, names).summary()


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the panel's versions and the periods that each one rewrote."""
    return Panel(spark, args.panel).history()


def _revisions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the panel's changes since an earlier version to a new Parquet folder."""
    panel = Panel(spark, args.panel)
    previous_versions = panel.versions()[:-1]
    if args.since is None and not previous_versions:
        raise SystemExit("the panel has no earlier state")
    diff_fn = revised_zones if args.zones else revised_quotations
    base_version = previous_versions[-1] if args.since is None else args.since
    diff_fn(panel.as_of(base_version), panel).write.parquet(args.out)
    return spark.read.parquet(args.out).groupBy("delivery", "period", "change").count()


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Restore the panel to an earlier version."""
    panel = Panel(spark, args.panel)
    panel.restore(args.version)
    return panel.history()


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save the quantile models, and evaluate them on the val and test splits."""
    features_df = materialize(
        build_training_features(Panel(spark, args.panel).quotations.read())
    )
    model = training.train_quantile_model(
        features_df, args.model, BoostingConfig(args.rounds)
    )
    return training.quantile_backtest(model, features_df)


def _train_baseline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and save the baseline range model, and evaluate it on the val and test splits."""
    quotes_df = Panel(spark, args.panel).quotations.read()
    timeline = Timeline.of(quotes_df)
    model = training.train_range_model(
        quotes_df, timeline, args.model, BoostingConfig(args.rounds)
    )
    return training.range_backtest(model, quotes_df, timeline)


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Estimate next semester's prices and publish them."""
    panel = Panel(spark, args.panel)
    model = QuantileModel.load(args.model)
    tables = panel.quotations.read(), panel.zone_snapshots.read()
    edition = publish_forecast(
        *tables, panel.calendar(), model, args.edition, args.build_date
    )
    return edition.manifest


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Draft the next edition without publishing it, and write its diff against the live one."""
    panel = Panel(spark, args.panel)
    model = QuantileModel.load(args.model)
    tables = panel.quotations.read(), panel.zone_snapshots.read()
    draft = draft_forecast(*tables, panel.calendar(), model, args.edition)
    live_edition = load_edition_or_empty(spark, args.edition)
    diff_editions(live_edition.estimates, draft.edition.estimates).write.parquet(
        args.out
    )
    return spark.read.parquet(args.out).groupBy("change").count()


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the zones, types and conditions that can be requested, and the app's menus."""
    edition = (
        load_edition(spark, args.edition) if args.edition else empty_edition(spark)
    )
    catalog = publish_catalog(Panel(spark, args.panel), edition, args.out)
    listing_df = catalog.listing(edition.estimates)
    if args.town:
        return listing_df.filter(col("town_key") == upper(lit(args.town)))
    return listing_df.groupBy("type_code", "type_name").agg(count("*").alias("n_zones"))


def _value(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a table of valuation requests and write the results to a new Parquet folder."""
    model = QuantileModel.load(args.model)
    requests_df = spark.read.schema(VALUATION_REQUESTS).parquet(args.requests)
    market = Market.around(
        requests_df, Panel(spark, args.panel).quotations.read(), model.max_lag_gap
    )
    value_properties(requests_df, market, model).write.parquet(args.out)
    return spark.read.parquet(args.out).groupBy("status").count()


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Look up published estimates for a table of selections and write a new Parquet folder."""
    selections_df = spark.read.schema(APP_SELECTIONS).parquet(args.selections)
    results_df = lookup_estimates(
        selections_df, load_edition(spark, args.edition).estimates
    )
    results_df.write.parquet(args.out)
    return spark.read.parquet(args.out).groupBy("found").count()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import, retrain unless a model is given, and publish."""
    model = QuantileModel.load(args.model) if args.model else None
    folders, names = _get_delivery_folders_and_names(args)
    settings = BoostingConfig(args.rounds)
    limits = AcceptanceLimits(args.max_vanished, args.max_moved, args.max_error_ratio)
    edition = refresh(
        spark,
        folders,
        model,
        args.out,
        args.build_date,
        settings,
        names,
        args.add,
        limits,
    )
    if edition is None:
        raise SystemExit("nothing was published: fewer than two periods were imported")
    return edition.manifest


def _rollback(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll back the last refresh: its panel, model and edition together."""
    return rollback_refresh(spark, args.out)


def _get_delivery_folders_and_names(
    args: argparse.Namespace,
) -> tuple[dict[int, str], dict[int, str]]:
    if args.names and len(args.names) != len(args.deliveries):
        raise SystemExit("give one name for each delivery")
    names = args.names or [folder.rstrip("/") for folder in args.deliveries]
    return dict(enumerate(args.deliveries, 1)), dict(enumerate(names, 1))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricepanel")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show", type=int, default=200, help="most report rows to print"
        )
        for option in options:
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        return subparser

    import_cmd = add_command("import", _import, "deliveries", "panel")
    add_command("history", _history, "panel")
    revisions_cmd = add_command("revisions", _revisions, "panel", "out")
    revisions_cmd.add_argument(
        "--since", type=int, help="a version; default: the one before the last"
    )
    revisions_cmd.add_argument(
        "--zones", action="store_true", help="compare zones, not quotations"
    )
    restore_cmd = add_command("restore", _restore, "panel")
    restore_cmd.add_argument(
        "--version", type=int, required=True, help="as listed by history"
    )
    train_cmd = add_command("train", _train, "panel", "model")
    train_baseline_cmd = add_command(
        "train-baseline", _train_baseline, "panel", "model"
    )
    forecast_cmd = add_command("forecast", _forecast, "panel", "model", "edition")
    add_command("preview", _preview, "panel", "model", "edition", "out")
    catalog_cmd = add_command("catalog", _catalog, "panel", "out")
    catalog_cmd.add_argument("--edition", **_OPTIONS["edition"])
    catalog_cmd.add_argument("--town", help="report this town's zones and types")
    add_command("value", _value, "panel", "model", "requests", "out")
    add_command("look-up", _lookup, "edition", "selections", "out")
    refresh_cmd = add_command("refresh", _refresh, "deliveries", "out")
    refresh_cmd.add_argument("--model", **_OPTIONS["model"])
    refresh_cmd.add_argument(
        "--max-vanished", type=float, help="share of live series that may vanish"
    )
    refresh_cmd.add_argument(
        "--max-moved", type=float, help="share that may move by over 10%%"
    )
    refresh_cmd.add_argument(
        "--max-error-ratio", type=float, help="of the new model to the live one"
    )
    add_command("roll-back", _rollback, "out")
    for subparser, model_module in (
        (train_cmd, quantile),
        (refresh_cmd, quantile),
        (train_baseline_cmd, baseline),
    ):
        subparser.add_argument(
            "--rounds",
            type=int,
            default=model_module.SETTINGS.rounds,
            help="trees per model",
        )
    for subparser in forecast_cmd, refresh_cmd:
        subparser.add_argument(
            "--build-date", type=date.fromisoformat, help="default: today"
        )
    for subparser in import_cmd, refresh_cmd:
        subparser.add_argument(
            "--names", nargs="+", help="a lasting name per delivery; default: folder"
        )
        subparser.add_argument(
            "--add", action="store_true", help="replace only what is delivered again"
        )
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> DataFrame:
    """Run a command in an existing session and return its summary report."""
    return _run_job(spark, _build_parser().parse_args(argv))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    try:
        return args.job(spark, args)
    except (
        FileNotFoundError,
        NoValidDeliveriesError,
        NothingToRollBackError,
        CommitConflictError,
        AcceptanceError,
    ) as exc:
        raise SystemExit(str(exc)) from exc


def main() -> None:
    """Parse the command-line arguments, run the job and print its report."""
    args = _build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricepanel").setLevel(logging.INFO)
    with build_session() as spark:
        report_df = _run_job(spark, args)
        report_df.orderBy(*report_df.columns).show(args.show, truncate=False)
