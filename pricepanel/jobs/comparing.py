"""Diff two versions of the same panel by territory.

Only periods whose files differ between the two manifests are read, so the cost scales with the
size of the change rather than the length of the history.
"""

from pyspark.sql import DataFrame

from pricepanel.operators.revisions import diff_quotations, diff_zones
from pricepanel.runtime.session import create_local_df
from pricepanel.schema import QUOTATIONS, ZONE_SNAPSHOTS
from pricepanel.sources.panel import Panel, PanelTable


def revised_quotations(old: Panel, new: Panel) -> DataFrame:
    """Apply :func:`diff_quotations` per ``delivery``. Either version may be empty."""
    version_dfs = _read_changed_periods(old.quotations, new.quotations, QUOTATIONS)
    return diff_quotations(*version_dfs, ["delivery"])


def revised_zones(old: Panel, new: Panel) -> DataFrame:
    """Apply :func:`diff_zones` per ``delivery``. Either version may be empty."""
    version_dfs = _read_changed_periods(
        old.zone_snapshots, new.zone_snapshots, ZONE_SNAPSHOTS
    )
    return diff_zones(*version_dfs, ["delivery"])


def _read_changed_periods(
    old: PanelTable, new: PanelTable, schema: str
) -> list[DataFrame]:
    """Read the periods that may differ from both versions; a missing ``delivery`` is null."""
    if old.root != new.root:
        raise ValueError(f"{old.root} and {new.root} are not states of one panel")
    changed_periods = old.periods_unlike(new)
    empty_df = create_local_df(old.spark, [], f"{schema}, delivery string")
    return [
        (
            empty_df.unionByName(table.of_periods(changed_periods).read(), True)
            if table.exists()
            else empty_df
        )
        for table in (old, new)
    ]
