"""Filter crawled pages against URL blocklists and allowlists as of each page's fetch time.

Each list is supplied as a change log of *events* with ``list_name``, ``pattern``, ``action``
(``block``, ``allow`` or ``remove``) and ``effective_at``. A pattern is a domain with an optional
path: ``example.com/forum`` matches that host and its subdomains, and that path and its subpaths.
Only built-in Spark SQL functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    lag,
    lead,
    lit,
    lower,
    regexp_extract,
    replace,
    rtrim,
    size,
    split,
    struct,
    trim,
    try_url_decode,
    when,
)

from pricepanel.llm.documents import wrap_rows_with_key, unwrap_rows
from pricepanel.llm.shards import settle
from pricepanel.operators.joins import lookup_join, adaptive_lookup_join

# In increasing order of precedence, to break ties between events with the same entry and timestamp.
ACTIONS = ("remove", "allow", "block")

# Scheme and userinfo are optional. Group 1 captures the host and group 2 the path.
_URL_PATTERN = (
    r"(?s)^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9a-f:.]++\]|[^\s/?#:\[\]]++)(?::\d*+)?+(/[^?#]*+)?+(?:[?#].*+|\s*+)$"
)
_IP_ADDRESS_PATTERN = r"^(\[.*\]|\d+\.\d+\.\d+\.\d+)$"


def build_validity_intervals(events: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` intervals (SCD type 2) for each entry of each list.

    An entry is a normalised pattern, and keeps its ``action`` until a later event changes it.
    An event with no timestamp applies from the beginning and gets a null ``valid_from``; a null
    ``valid_to`` means the entry is still active. Duplicate events have no effect, and the strictest
    action wins among simultaneous events. Events without a host or a known action are ignored.
    """
    parsed = _located(
        events.select("list_name", "pattern", "action", "effective_at"), "pattern"
    )
    normalised = parsed.select(
        "list_name",
        concat_ws("/", array_join("labels", "."), "segments").alias("entry"),
        size("labels").alias("n_labels"),
        size("segments").alias("n_segments"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower(trim("action"))).alias("strength"),
    ).filter("n_labels > 0 AND strength > 0")
    deduplicated = normalised.groupBy(
        "list_name", "entry", "n_labels", "n_segments", "valid_from"
    ).agg(element_at(lit(list(ACTIONS)), F.max("strength").cast("int")).alias("action"))
    entry_window = Window.partitionBy("list_name", "entry").orderBy("valid_from")
    changes = deduplicated.withColumn(
        "before", lag("action", 1, "remove").over(entry_window)
    )
    changes = changes.filter("action != before").drop("before")
    intervals = changes.withColumn("valid_to", lead("valid_from").over(entry_window))
    return intervals.filter("action != 'remove'")


def classify_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each capture (``url``, ``fetched_at``) against the lists as of its fetch time.

    Among the active matching entries, the longest host wins, then the longest path, then block over
    allow, then the list name that sorts last. ``verdict`` is ``blocked``, ``allowed``,
    ``unlisted``, or ``invalid`` for a URL that is null or has no host. ``kept`` is true for
    ``allowed`` and ``unlisted``. ``list_name``, ``entry``, ``valid_from`` and ``valid_to`` describe
    the winning entry.

    Matching ignores case, scheme, userinfo, port, query, fragment and percent-encoding of the path.
    A capture with no timestamp is evaluated against the latest state of the lists. Duplicate rows
    are preserved and get the same result. Existing columns with the output names are overwritten,
    and either input may be empty.
    """
    visit_key = struct("url", col("fetched_at").cast("timestamp").alias("at")).alias(
        "visit"
    )
    keyed_captures = wrap_rows_with_key(captures, visit_key)
    matches = _join_active_entries(
        captures.select(visit_key), settle(build_validity_intervals(events))
    )
    precedence = struct(
        "n_labels",
        "n_segments",
        "action",
        "list_name",
        "entry",
        "valid_from",
        "valid_to",
    )
    decisions = matches.groupBy("visit").agg(F.max(precedence).alias("decision"))
    classified = _located(
        lookup_join(keyed_captures, decisions, ["visit"]), "visit.url"
    ).withColumn(
        "verdict",
        when(size("labels") == 0, "invalid")
        .when(col("decision.action") == "block", "blocked")
        .when(col("decision.action") == "allow", "allowed")
        .otherwise("unlisted"),
    )
    decision_columns = ("list_name", "entry", "valid_from", "valid_to")
    return unwrap_rows(
        classified,
        verdict=col("verdict"),
        kept=col("verdict").isin("allowed", "unlisted"),
        **{name: col(f"decision.{name}") for name in decision_columns},
    )


def _join_active_entries(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each visit to the entries that match its URL and were active at its fetch time.

    Each URL is exploded into every entry that could match it, up to the maximum depth in the lists,
    which makes this an equi-join. For large lists, hot join keys are salted.
    """
    max_labels, max_segments = intervals.agg(
        F.max("n_labels"), F.max("n_segments")
    ).first()
    hosts_expr = f"""transform(sequence(1, least(size(labels), {max_labels or 1})),
        n -> array_join(slice(labels, -n, n), '.'))"""
    entries_expr = f"""transform(sequence(0, least(size(segments), {max_segments or 0})),
        n -> concat_ws('/', domain, slice(segments, 1, n)))"""
    candidates = (
        _located(visits, "visit.url")
        .filter("size(labels) > 0")
        .selectExpr("visit", "segments", f"explode({hosts_expr}) AS domain")
        .selectExpr("visit", f"explode({entries_expr}) AS entry")
    )
    return adaptive_lookup_join(
        candidates, intervals, ["entry"], spread_by=["visit"]
    ).filter(
        """action IS NOT NULL AND coalesce(valid_from <= visit.at, true)
        AND (valid_to IS NULL OR visit.at < valid_to)"""
    )


def _located(df: DataFrame, url_column: str) -> DataFrame:
    """Parse a URL column into host ``labels`` and path ``segments``. An IP address is one label."""

    def extract_group(group: int) -> Column:
        return regexp_extract(lower(coalesce(url_column, lit(""))), _URL_PATTERN, group)

    host = extract_group(1)
    path = rtrim(extract_group(2))
    decoded_path = try_url_decode(replace(path, lit("+"), lit("%2B")))
    labels = when(host.rlike(_IP_ADDRESS_PATTERN), array(host)).otherwise(
        split(host, r"\.")
    )
    segments = split(coalesce(lower(decoded_path), path), "/")
    return df.withColumns(
        {"labels": array_remove(labels, ""), "segments": array_remove(segments, "")}
    )
