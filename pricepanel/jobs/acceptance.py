"""Acceptance checks that a refresh must pass before it replaces the live outputs.

A refresh can complete without errors and still produce bad output. A rejected delivery removes its
whole territory from the edition, a file in the wrong unit shifts all its prices, and a retrained
model can be less accurate than the one it replaces.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricepanel.operators.estimates import diff_editions
from pricepanel.runtime.session import run_concurrently


class AcceptanceError(ValueError):
    """A new edition or model exceeded the acceptance limits, so nothing was published."""


@dataclass(frozen=True)
class AcceptanceLimits:
    """Thresholds on how much a refresh may differ from the live outputs. ``None`` skips a check.

    ``max_vanished`` is the fraction of live series that may lose their estimate, and ``max_moved``
    the fraction whose midpoint may change by more than ``sharp_percent``. ``max_error_ratio`` caps
    a retrained model's mean absolute error, as a multiple of the live model's on the same rows.
    """

    max_vanished: float | None = None
    max_moved: float | None = None
    max_error_ratio: float | None = None
    sharp_percent: int = 10

    def __post_init__(self) -> None:
        if not all(0 <= threshold <= 1 for threshold in self._shares().values()):
            raise ValueError("max_vanished and max_moved are shares between 0 and 1")
        if self.max_error_ratio is not None and not self.max_error_ratio > 0:
            raise ValueError("max_error_ratio must be above 0")

    def accept_edition(self, live_df: DataFrame, new_df: DataFrame) -> None:
        """Raise :class:`AcceptanceError` if the new estimates differ too much from the live ones.

        Added series do not count towards the limits, so the first edition always passes.
        """
        if not (thresholds := self._shares()):
            return
        change_counts_df = (
            diff_editions(live_df, new_df, self.sharp_percent).groupBy("change").count()
        )
        n_live, change_counts = run_concurrently(
            live_df.sparkSession, live_df.count, change_counts_df.collect
        )
        violations = [
            f"{count} of {n_live} series {change}, over the limit of {thresholds[change]:.1%}"
            for change, count in sorted(change_counts)
            if change in thresholds and count / n_live > thresholds[change]
        ]
        if violations:
            raise AcceptanceError(
                f"the new edition was rejected: {'; '.join(violations)}"
            )

    def accept_model(self, live_df: DataFrame, new_df: DataFrame) -> None:
        """Raise :class:`AcceptanceError` if the new model's error exceeds the allowed ratio.

        Both inputs are backtests on the same held-out rows, with ``n`` and ``mae`` for each split.
        The check passes if there are no held-out rows.
        """
        if self.max_error_ratio is None:
            return
        weighted_mae = expr("try_divide(sum(n * mae), sum(n))")
        live_error, new_error = (
            backtest_df.agg(weighted_mae).first()[0]
            for backtest_df in (live_df, new_df)
        )
        if new_error is not None and new_error > live_error * self.max_error_ratio:
            raise AcceptanceError(
                f"the new model was rejected: its held-out error of {new_error:.4g} is over "
                f"{self.max_error_ratio:g} times the live model's {live_error:.4g}"
            )

    def _shares(self) -> dict[str, float]:
        thresholds = {"vanished": self.max_vanished, "moved": self.max_moved}
        return {
            change: threshold
            for change, threshold in thresholds.items()
            if threshold is not None
        }


NO_LIMITS = AcceptanceLimits()
