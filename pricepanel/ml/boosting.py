"""Histogram-based gradient-boosted trees (Friedman, 2001), trained on Spark using all rows.

Spark ML's built-in boosting has no quantile loss, rejects missing values and scans the data
several times per tree. Here each boosting round takes a single pass, shared by all models.
This works by pipelining the trees of successive rounds: a pass computes the leaf values of the
oldest fully grown tree and evaluates splits for the open leaves of all others. Splits are thus
chosen on gradients that are a few rounds stale by the time their tree is used, but leaf values
always come from the current residuals, so no round increases the training loss.

Training uses no sampling or other randomness, so it needs no seed.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, concat, count, lit, rint, xxhash64

from pricepanel.ml.ensembles import Ensembles
from pricepanel.ml.growth import Sapling
from pricepanel.ml.losses import Loss
from pricepanel.ml.outcomes import Outcome
from pricepanel.ml.progress import Progress
from pricepanel.ml.training_set import Round, TrainingSet, bin_edges, vocabularies
from pricepanel.ml.trees import MAX_LEAVES, Binning, Tree
from pricepanel.operators.ranking import exact_quantiles
from pricepanel.runtime.session import in_background, run_concurrently
from pricepanel.runtime.workspace import is_file_scan, materialize
from pricepanel.sources.stored import StoredTable

log = logging.getLogger(__name__)

CHECKPOINT_INTERVAL = 50

# Round to this many decimal places before hashing, to ignore floating-point summation-order noise.
_FINGERPRINT_DECIMALS = 6


class Objective(NamedTuple):
    """A model to fit: its name, its target as a SQL expression, and its loss function."""

    name: str
    target: str
    loss: Loss


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Trees grow best-first, up to ``max_leaves`` and ``max_depth`` if set.

    With ``overlap`` disabled, trees grow one at a time and take one pass per level.
    """

    rounds: int
    learning_rate: float = 0.1
    max_depth: int | None = 5
    min_leaf_rows: int = 20
    max_bins: int = 255
    overlap: bool = True
    max_leaves: int = MAX_LEAVES

    def __post_init__(self):
        if not 2 <= self.max_leaves <= MAX_LEAVES:
            raise ValueError(f"a tree may have from 2 to {MAX_LEAVES} leaves")


class FitResult(NamedTuple):
    """Fitted models. ``losses`` holds each model's mean training loss per round, from round 0."""

    ensembles: Ensembles
    n_rows: int
    losses: dict[str, list[float | None]]
    resumed_after: int | None


def fit_boosted_trees(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    objectives: Sequence[Objective],
    settings: BoostingConfig,
    progress_dir: str | None = None,
    stop_after: int | None = None,
    times: Sequence[str] = (),
) -> FitResult:
    """Fit one model per objective on all rows of ``df``. Features may be null; targets may not.

    If ``progress_dir`` is set, a checkpoint is written there periodically, and training resumes
    from an unfinished run with the same data and settings. ``stop_after`` stops training early,
    after that round. If ``df`` is empty, each model predicts 0.

    ``times`` names the features that distinguish observations within a time series. Setting it
    speeds up training under squared loss without changing the result.
    """
    spark = df.sparkSession
    losses = {objective.name: objective.loss for objective in objectives}
    target_exprs = (
        f"double({objective.target}) AS {objective.name}" for objective in objectives
    )
    df = df.selectExpr(*categorical_cols, *numeric_cols, *target_exprs)
    df = df if is_file_scan(df) else materialize(df)
    run_metadata = _build_run_metadata(df, categorical_cols, objectives, settings)
    last_round = (
        settings.rounds if stop_after is None else min(stop_after, settings.rounds)
    )

    checkpoint = StoredTable(spark, progress_dir) if progress_dir else None
    saved_metadata = checkpoint.notes() if checkpoint else {}
    if saved_metadata.get("run") == run_metadata and saved_metadata["round_no"] <= min(
        last_round, settings.rounds - 1
    ):
        progress = Progress.load(checkpoint)
        resumed_after = progress.round_no
        log.info("continuing after boosting round %d", resumed_after)
    else:
        progress = _init_progress(df, categorical_cols, numeric_cols, losses, settings)
        resumed_after = None

    if n_rows := run_metadata["n_rows"]:
        training_set = TrainingSet(
            df, n_rows, progress.binning, losses, settings.min_leaf_rows, times
        )
        with training_set, in_background(spark) as submit:
            booster = _Booster(training_set, n_rows, settings)
            while progress.round_no < last_round:
                booster.advance(
                    progress, min(progress.round_no + CHECKPOINT_INTERVAL, last_round)
                )
                log.info(
                    "boosting round %d: losses %s",
                    progress.round_no,
                    progress.losses[-1],
                )
                if checkpoint:
                    submit(
                        partial(
                            progress.set_aside().save, spark, checkpoint, run_metadata
                        )
                    )
            booster.measure(progress)

    ensembles = Ensembles(
        categorical_cols, numeric_cols, progress.by_model(progress.finished)
    )
    loss_curves = zip(*progress.losses or [[None] * len(losses)])
    return FitResult(
        ensembles,
        run_metadata["n_rows"],
        dict(zip(losses, map(list, loss_curves))),
        resumed_after,
    )


@dataclass
class _Booster:
    training_set: TrainingSet
    n_rows: int
    settings: BoostingConfig

    def advance(self, progress: Progress, to_round: int) -> None:
        while progress.round_no < to_round:
            self._begin_trees(progress)
            grown_trees = self._take_shaped(progress)
            growing = [
                [builder for builder in builders if builder.open]
                for builders in progress.growing
            ]
            outcome = self.training_set.tally(progress.finished, grown_trees, growing)
            self._note_loss(progress, outcome)
            if grown_trees:
                self._finish_round(progress, grown_trees, outcome)
            self._grow(
                [builder for builders in growing for builder in builders], outcome
            )

    def measure(self, progress: Progress) -> None:
        self._note_loss(progress, self.training_set.tally(progress.finished, [], []))

    def _begin_trees(self, progress: Progress) -> None:
        for builders in progress.growing:
            can_start_tree = self.settings.overlap or not builders
            if (
                can_start_tree
                and progress.round_no + len(builders) < self.settings.rounds
            ):
                builders.append(Sapling(Tree(progress.binning)))

    def _take_shaped(self, progress: Progress) -> Round:
        """Pop each model's oldest fully grown tree, or return an empty list if any model has none."""
        ready = [
            [i for i, builder in enumerate(builders) if not builder.open]
            for builders in progress.growing
        ]
        if not all(ready):
            return []
        return [
            builders.pop(indices[0]).tree
            for builders, indices in zip(progress.growing, ready)
        ]

    def _note_loss(self, progress: Progress, outcome: Outcome) -> None:
        progress.losses[progress.round_no :] = [(outcome.losses / self.n_rows).tolist()]

    def _finish_round(self, progress: Progress, trees: Round, outcome: Outcome) -> None:
        for tree, leaf_values in zip(trees, outcome.leaf_values, strict=True):
            tree.values = (self.settings.learning_rate * leaf_values).tolist()
        progress.finished.append(trees)

    def _grow(self, builders: list[Sapling], outcome: Outcome) -> None:
        splits = iter(outcome.splits)
        for builder in builders:
            tree_splits = islice(splits, len(builder.open))
            builder.grow(tree_splits, self.settings.max_leaves, self.settings.max_depth)


def _init_progress(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    losses: dict[str, Loss],
    settings: BoostingConfig,
) -> Progress:
    vocabs, edges, constants = run_concurrently(
        df.sparkSession,
        lambda: vocabularies(df, categorical_cols, settings.max_bins),
        lambda: bin_edges(df, numeric_cols, settings.max_bins),
        lambda: fit_constant_predictions(df, losses),
    )
    binning = Binning(vocabs, edges)
    initial_trees = [Tree(binning) for _ in losses]
    for tree, name in zip(initial_trees, losses):
        tree.values = [constants.get(name, 0.0)]
    return Progress(list(losses), binning, [initial_trees], [[] for _ in losses])


def fit_constant_predictions(
    df: DataFrame, losses: dict[str, Loss]
) -> dict[str, float]:
    """Return the loss-minimizing constant per target column, or an empty dict if ``df`` is empty."""
    quantiles = {
        name: loss.quantile
        for name, loss in losses.items()
        if loss.quantile is not None
    }
    squared_loss_cols = [name for name in losses if name not in quantiles]
    constants = {}
    if quantiles:
        unpivoted_df = df.unpivot([], list(quantiles), "target", "value")
        quantile_rows = exact_quantiles(
            unpivoted_df, ["target"], "value", quantiles
        ).collect()
        constants.update((row.target, row[row.target]) for row in quantile_rows)
    if squared_loss_cols:
        unpivoted_df = df.unpivot([], squared_loss_cols, "target", "value")
        constants.update(unpivoted_df.groupBy("target").agg(avg("value")).collect())
    return constants


def _build_run_metadata(
    df: DataFrame,
    categorical_cols: Sequence[str],
    objectives: Sequence[Objective],
    settings: BoostingConfig,
) -> dict[str, Any]:
    """Return the run's settings and a checksum over all columns that is independent of row order."""
    hash_inputs = (
        (
            concat(lit(column), column)
            if column in categorical_cols
            else coalesce(rint(col(column) * 10.0**_FINGERPRINT_DECIMALS), lit(0.5))
        )
        for column in df.columns
    )
    n_rows, digest = df.agg(
        count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(28)"))
    ).first()
    return {
        "settings": asdict(settings),
        "columns": df.columns,
        "quantiles": [objective.loss.quantile for objective in objectives],
        "n_rows": n_rows,
        "digest": str(digest),
    }
