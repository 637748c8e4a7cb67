"""Arithmetic on periods, which are encoded as ``year * 10 + semester``."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, regexp_extract, shiftright, when

# Matches the year and semester in the banner (first line) of a release file.
BANNER_PATTERN = "Semestre ([0-9]{4})/([0-9])"


def period_year(period: str) -> Column:
    """Extract the year from the named period column."""
    return expr(f"int({period} div 10)")


def period_semester(period: str) -> Column:
    """Extract the semester (1 or 2) from the named period column."""
    return expr(f"{period} % 10")


def period_label(period: str) -> Column:
    """Format the named period column for display: 20252 becomes ``2025/2``."""
    return concat(period_year(period), lit("/"), period_semester(period))


def period_ordinal(period: str) -> Column:
    """Return the number of semesters since year 0, so consecutive periods differ by one."""
    return period_year(period) * 2 + period_semester(period) - 1


def period_from_ordinal(ordinal: Column) -> Column:
    """Convert an ordinal back to a period; the inverse of :func:`period_ordinal`."""
    return shiftright(ordinal, 1) * 10 + ordinal % 2 + 1


def next_period(period: str) -> Column:
    """Return the semester after the named period column, e.g. 20251 -> 20252 -> 20261."""
    return expr(f"{period} + if({period} % 10 = 1, 1, 9)")


def banner_period(banner: Column | str) -> Column:
    """Extract the first period in a banner; null if there is none or its semester is invalid."""
    year, semester = (regexp_extract(banner, BANNER_PATTERN, group) for group in (1, 2))
    return when(semester.isin("1", "2"), concat(year, semester).try_cast("int"))
