"""Mix sources to target weights by balanced sampling: the cube method (Deville and Tillé, 2004).

A source sampled at ``rate`` times its word count contributes ``floor(rate)`` copies of every
document, plus one more with the fractional part as its inclusion probability. The *flight phase*
randomly moves those probabilities to 0 or 1, along directions that preserve the expected word and
document counts. It runs on hash-partitioned blocks of each source. Undecided documents are merged
into fewer blocks and processed again, until only a few per source remain for the *landing phase*.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricepanel.llm.documents import wrap_rows_with_key, whole_row_key, word_count
from pricepanel.llm.shards import (
    Batches,
    map_shards,
    numbers,
    settle,
    settle_step,
    whole,
)
from pricepanel.operators.joins import adaptive_lookup_join, get_shuffle_partitions
from pricepanel.operators.ranking import add_row_numbers

# Maps a source's name and 1-based position (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]

LANDING_UNITS = 12
COPIES_PER_CHUNK = 1024

_PROBABILITY_TOLERANCE = 1e-9
_UNITS_SCHEMA = (
    "key struct<owner: long, digest: long>, doc_id long, size long, source string, position long, "
    "source_size long, target double, certain long, blocks long, chance double"
)


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up sources by name; ``None`` matches a null source."""

    def get_weight(source: Column, _: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*cases, lit(float(default)))

    return get_weight


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns the weights in ``cycle`` to sources round-robin."""
    return lambda _, position: get(
        lit([*map(float, cycle)]), (position - 1) % len(cycle)
    )


def build_mix_plan(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    budget: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    block_rows: int = 2048,
    keep_chances: bool = False,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    ``budget`` times the total word count is allocated to the sources by weight. Each target is
    capped at ``max_repeats`` times its source's word count, and the excess is redistributed to the
    other sources. The output columns are ``key``, ``doc_id``, ``source``, ``size`` (word count),
    ``source_size``, ``target`` and ``copies``.

    By default, :func:`run_landing_phase` gets as close to each target as possible. With
    ``keep_chances``, :func:`run_unbiased_landing_phase` is used instead, which preserves inclusion
    probabilities but may miss a target by one document's word count.

    A null source is treated as its own source. Null or blank texts have size 0, long texts are
    never split, and a source with no words or no weight contributes nothing. Duplicate rows and
    rows without an id are sampled like any other. Other columns only serve to distinguish rows,
    and empty input returns no rows. The result depends on ``seed``, but not on row order or
    partitioning.
    """
    if block_rows < 4 * LANDING_UNITS:
        raise ValueError(f"block_rows must be at least {4 * LANDING_UNITS}")
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    doc_id = col("doc_id").cast("long")
    size = word_count().alias("size")
    sizes_df = settle(docs.select(whole_row_key(docs), doc_id, source_key, size))
    sources_df = compute_source_targets(sizes_df, weights, budget, max_repeats)
    sources_df = sources_df.withColumn("blocks", ceil(col("n_docs") / block_rows))
    n_shards, max_blocks = (
        n or 0 for n in sources_df.agg(F.sum("blocks"), F.max("blocks")).first()
    )

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    units_df = adaptive_lookup_join(
        sizes_df, sources_df, ["origin"], spread_by=["key"]
    ).select(
        "key",
        "doc_id",
        "size",
        "source",
        "position",
        "source_size",
        "target",
        floor(rate).alias("certain"),
        "blocks",
        (rate - floor(rate)).alias("chance"),
    )
    fan_in = block_rows // LANDING_UNITS
    decided_dfs = []
    while max_blocks > 1:
        flight_df = settle(_run_flight_by_block(units_df, n_shards, seed, keep_chances))
        decided_dfs.append(flight_df.filter("chance IN (0, 1)"))
        units_df = flight_df.filter("chance NOT IN (0, 1)")
        units_df = units_df.withColumn("blocks", ceil(col("blocks") / fan_in))
        n_shards = math.ceil(n_shards / fan_in)
        max_blocks = math.ceil(max_blocks / fan_in)
    landing_df = _run_flight_by_block(units_df, n_shards, seed, keep_chances)
    return reduce(DataFrame.union, decided_dfs, landing_df).selectExpr(
        "key",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "certain + CAST(chance AS long) AS copies",
    )


def mix_sources(docs: DataFrame, weights: WeightFunction, **settings) -> DataFrame:
    """Return the mixed corpus, repeating each full row as often as :func:`build_mix_plan` specifies.

    Identical rows are deduplicated for the shuffle and expanded afterwards. Very large copy counts
    are split into chunks and spread across tasks to avoid skew.
    """

    def count_copies_by_key() -> DataFrame:
        plan_df = build_mix_plan(docs, weights, **settings).filter("copies > 0")
        return plan_df.groupBy("key").agg(F.sum("copies").alias("copies"))

    copies_df = settle_step(count_copies_by_key)
    sampled_df = (
        wrap_rows_with_key(docs, whole_row_key(docs))
        .unionByName(copies_df, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            first("row", ignorenulls=True).alias("row"), F.max("copies").alias("copies")
        )
        .filter("copies > 0")
    )
    if (copies_df.agg(F.max("copies")).first()[0] or 0) > COPIES_PER_CHUNK:
        chunk_starts = sequence(lit(0), col("copies") - 1, lit(COPIES_PER_CHUNK))
        sampled_df = (
            sampled_df.withColumn("first", explode(chunk_starts))
            .withColumn(
                "copies", least(col("copies") - col("first"), lit(COPIES_PER_CHUNK))
            )
            .repartition(get_shuffle_partitions(docs), "key", "first")
        )
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def compute_source_targets(
    sizes_df: DataFrame, weights: WeightFunction, budget: float, max_repeats: float
) -> DataFrame:
    """Return one row per source, with its ``position``, ``n_docs``, ``source_size`` and ``target``.

    Uses water-filling: the words per unit of weight are raised until the capped targets exhaust
    the budget. Each iteration is one aggregation, so this scales to high-cardinality sources such
    as the hosts of a web crawl.
    """
    totals_df = sizes_df.groupBy("origin").agg(
        count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    keyed_df = totals_df.selectExpr(
        "*", "origin.source", "origin.source IS NULL AS unnamed", "0 AS mix"
    )
    sources_df = add_row_numbers(keyed_df, ["mix"], ["unnamed", "source"])
    weight = greatest(weights(col("source"), col("position")), lit(0.0))
    cap = col("source_size") * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, remaining_budget, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum(
                col("source_size") * float(budget) - when(is_capped, cap).otherwise(0)
            ),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, cap)
            )
        words_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    left: int = LANDING_UNITS,
) -> np.ndarray:
    """Round all but at most ``left`` probabilities to 0 or 1, preserving expectations and totals.

    For three documents, the cross product of their sizes with (1, 1, 1) spans the null space of
    the word count and document count constraints. Stepping along it until a probability reaches 0
    or 1 decides one of the three. The sign is drawn so that the expected change is zero.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > left:
        n_triples = min(len(undecided) // 3, len(undecided) - left)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(n_triples, 3)
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_walk_step(probs[triples], directions, rng)
    return probs


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forwards or backwards along its direction until a probability reaches 0 or 1."""
    with np.errstate(divide="ignore"):
        forward_step = (
            np.where(directions > 0, 1 - probs, probs) / np.abs(directions)
        ).min(axis=1)
        backward_step = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=1)
    is_forward = rng.random(len(probs)) * (forward_step + backward_step) < backward_step
    updated = (
        probs + np.where(is_forward, forward_step, -backward_step)[:, None] * directions
    )
    return np.where(
        np.abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
        updated > 0.5,
        updated,
    )


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to minimise the word count error, keeping the document
    count within one of its expectation."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    candidates = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    )
    errors = candidates - probs[undecided]
    count_errors = np.abs(errors.sum(axis=1))
    best = np.lexsort(
        (
            count_errors,
            np.abs(errors @ sizes[undecided]),
            count_errors > 1 + _PROBABILITY_TOLERANCE,
        )
    )[0]
    rounded = probs.copy()
    rounded[undecided] = candidates[best]
    return rounded


def run_unbiased_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities without bias by relaxing the constraints one at a time.

    The flight phase continues until two documents remain. These are updated under the word count
    constraint only, and the last one is an independent Bernoulli draw.
    """
    probs = run_flight_phase(probs, sizes, rng, left=2)
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))):
        direction = np.ones(1)
        if len(undecided) == 2:
            first_size, second_size = (
                sizes[undecided] if sizes[undecided].any() else (1.0, 1.0)
            )
            direction = np.array([second_size, -first_size])
        probs[undecided] = _random_walk_step(
            probs[None, undecided], direction[None], rng
        )[0]
    return probs


def _run_flight_by_block(
    units_df: DataFrame, n_shards: int, seed: int, keep_chances: bool
) -> DataFrame:
    sharded_df = units_df.withColumn(
        "shard", pmod(xxhash64("key", lit(seed)), "blocks")
    )
    process_block = partial(_run_block_flight, seed, keep_chances)
    return map_shards(
        sharded_df,
        process_block,
        _UNITS_SCHEMA,
        shards=n_shards,
        within=["position"],
        order=["key", "chance"],
    )


def _run_block_flight(seed: int, keep_chances: bool, batches: Batches) -> Batches:
    block = whole(batches)
    position, n_blocks, shard = (
        block[name][0].as_py() for name in ("position", "blocks", "shard")
    )
    sizes = numbers(block, "size").astype(float)
    rng = np.random.default_rng([seed, position, n_blocks, shard])
    probs = run_flight_phase(numbers(block, "chance"), sizes, rng)
    if n_blocks == 1:
        probs = (
            run_unbiased_landing_phase(probs, sizes, rng)
            if keep_chances
            else run_landing_phase(probs, sizes)
        )
    yield block.drop_columns(["shard", "chance"]).append_column(
        "chance", pa.array(probs)
    )
