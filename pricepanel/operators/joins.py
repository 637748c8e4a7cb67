"""Join and partitioning helpers for skewed keys."""

import math
from collections.abc import Sequence
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from pricepanel.runtime.workspace import is_local_relation, materialize

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20
MAX_SALTS = 1000
KEY_BUCKETS = 2**14

# A task that runs several aggregations and sorts buffers its rows in each of them, so it gets about
# a quarter of the rows that ``with_small_shuffle_partitions`` allows for a single such operator.
ROWS_PER_TASK = 80_000


def try_broadcast(df: DataFrame) -> DataFrame | None:
    """Evaluate ``df`` and return it with a broadcast hint, or ``None`` if it exceeds the limits.

    An executor task measures the rows as strings and sends them to the driver only if they fit.
    Local relations are already in memory and are measured in place.
    """
    if is_local_relation(df):
        row_sizes = df.select(octet_length(struct("*").cast("string"))).collect()
        within_limits = (
            len(row_sizes) <= BROADCAST_ROWS
            and sum(size for (size,) in row_sizes) <= BROADCAST_BYTES
        )
        return broadcast(df) if within_limits else None
    partition_window = Window.partitionBy(spark_partition_id())
    total_bytes = F.sum(octet_length(col("row").cast("string"))).over(partition_window)
    within_limits = (count("*").over(partition_window) <= BROADCAST_ROWS) & (
        total_bytes <= BROADCAST_BYTES
    )
    schema = df.schema.toNullable()
    limited = df.select(struct("*").cast(schema).alias("row")).limit(BROADCAST_ROWS + 1)
    arrow_table = limited.select(when(within_limits, col("row")).alias("row")).toArrow()
    if arrow_table["row"].null_count:
        return None
    flattened = arrow_table.flatten().rename_columns(df.columns)
    return broadcast(df.sparkSession.createDataFrame(flattened, schema))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it is within the limits, or return it unchanged for a shuffle join."""
    broadcast_df = try_broadcast(df)
    return df if broadcast_df is None else broadcast_df


def materialise(df: DataFrame) -> DataFrame:
    """Prepare ``df`` for reuse: broadcast it if it is small, otherwise materialize it to storage."""
    broadcast_df = try_broadcast(df)
    return materialize(df) if broadcast_df is None else broadcast_df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return ``spark.sql.shuffle.partitions`` for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys that would overload a shuffle partition, for :func:`lookup_join`.

    A single-pass frequent-items sketch finds at most ``MAX_SALTS`` keys. False positives are
    possible; they only replicate a few extra rows and do not affect the join result.
    """
    return find_hot_keys_per_join(facts, [keys])[0]


def find_hot_keys_per_join(
    facts: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[list[int]]:
    """Compute :func:`find_hot_keys` for several sets of join keys in a single pass."""
    min_support = 1 / min(2 * get_shuffle_partitions(facts), MAX_SALTS)
    key_hashes = facts.select(
        *(xxhash64(*keys).alias(f"by_{i}") for i, keys in enumerate(key_sets))
    )
    return [
        sorted(hot_keys)
        for hot_keys in key_hashes.freqItems(key_hashes.columns, min_support).first()
    ]


def repartition_by_skew(df: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Split ``df`` into one or two DataFrames with disjoint keys, for repeated grouping.

    The first is repartitioned by ``keys``, so all steps that group by at least those keys share one
    shuffle. Hot keys, if any, go into a second DataFrame that is not repartitioned, so partial
    aggregation reduces it before any shuffle. Skew is detected by counting rows per hash bucket in
    one pass; unlike the sketch in :func:`find_hot_keys`, this can tell when no key is hot.
    """
    bucket = pmod(xxhash64(*keys), lit(KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    min_partitions = min(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    n_partitions = max(
        math.ceil(sum(bucket_sizes.values()) / ROWS_PER_TASK), min_partitions
    )
    median_size = median(
        bucket_sizes.get(bucket_id, 0) for bucket_id in range(KEY_BUCKETS)
    )
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size - median_size > ROWS_PER_TASK / 2
    ]
    if not hot_buckets:
        return [df.repartition(n_partitions, *keys)]
    return [
        df.filter(~bucket.isin(hot_buckets)).repartition(n_partitions, *keys),
        df.filter(bucket.isin(hot_buckets)),
    ]


def adaptive_lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Left-join by broadcast if ``lookup_df`` is small, otherwise by a salted :func:`lookup_join`."""
    if (broadcast_df := try_broadcast(lookup_df)) is not None:
        return facts.join(broadcast_df, list(keys), "left")
    return lookup_join(
        facts, lookup_df, keys, spread_by=spread_by, hot=find_hot_keys(facts, keys)
    )


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str] = (),
    hot: Sequence[int] = (),
) -> DataFrame:
    """Left-join ``facts`` to a lookup table with few rows per key. Null keys never match.

    Fact rows with a null or ``hot`` key are salted using their ``spread_by`` columns, and the
    lookup rows for hot keys are replicated across all salt values.

    Both sides are shuffled on a hash of the key and salt. This gives the lookup table its own
    exchange even if it was just aggregated by the same keys, which adaptive query execution (AQE)
    requires in order to split any remaining skewed partitions.
    """
    fact_salt = lookup_salt = "0L"
    if spread_by:
        salt_hash = f"xxhash64({', '.join(spread_by)})"
        if hot:
            n_salts = min(get_shuffle_partitions(facts) * 4, MAX_SALTS)
            is_hot = f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
            fact_salt = f"if({is_hot}, pmod({salt_hash}, {n_salts}), 0L)"
            lookup_salt = f"explode(sequence(0L, if({is_hot}, {n_salts - 1}L, 0L)))"
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        fact_salt = f"if({has_null_key}, {salt_hash}, {fact_salt})"
    facts = _with_salted_key(facts, keys, fact_salt)
    lookup_df = _with_salted_key(lookup_df, keys, lookup_salt)
    return facts.join(lookup_df, ["_route", *keys], "left").drop("_route")


def split_by_membership_filter(
    df: DataFrame, owner: str, owner_ids: DataFrame, max_words: int = 2**20
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``owner`` column may be in ``owner_ids``, and the rest.

    ``owner_ids`` has a single column. Only the first result needs to be shuffled for a subsequent
    join. Membership is tested with a Bloom filter of at most ``max_words`` 64-bit words; if there
    are more ids than bits, every row is treated as a possible match.
    """
    n_ids = owner_ids.count()
    if n_ids > 64 * max_words:
        return df, df.filter("false")
    n_words = min(n_ids // 2 + 1, max_words)

    def build_bit_position_exprs(column: str) -> list[str]:
        key_hash = f"xxhash64(bigint({column}))"
        return [
            f"pmod({key_hash} >> 6, {n_words}) AS _word",
            f"1L << int({key_hash} & 63) AS _bit",
        ]

    bloom_filter = owner_ids.selectExpr(
        *build_bit_position_exprs(owner_ids.columns[0])
    ).groupBy("_word")
    bloom_filter = broadcast(bloom_filter.agg(bit_or("_bit").alias("_bits")))
    probed = df.selectExpr("*", *build_bit_position_exprs(owner)).join(
        bloom_filter, "_word", "left"
    )
    might_contain = expr("coalesce(_bits & _bit, 0) != 0")
    return tuple(
        probed.filter(predicate).select(*df.columns)
        for predicate in (might_contain, ~might_contain)
    )


def _with_salted_key(df: DataFrame, keys: Sequence[str], salt_sql: str) -> DataFrame:
    salted = df.withColumn("_route", expr(salt_sql))
    return salted.withColumn("_route", xxhash64(*keys, "_route"))
