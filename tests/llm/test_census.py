"""Tests for shared-key aggregation and join optimization helpers against brute-force results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from pricepanel.llm import census, documents
from pricepanel.llm.census import aggregate_shared_keys
from pricepanel.llm.documents import split_by_owner
from pricepanel.llm.shards import iter_rows, salted_join
from pricepanel.runtime.session import create_local_df


def test_shared_records_get_first_owner_count_and_owner_set_id(spark, monkeypatch):
    monkeypatch.setattr(census, "SHARD_RECORDS", 100)
    rng = random.Random(1)
    record_dtype = np.dtype([("key", "<i8"), ("owner", "<i8")])
    owners = [*range(-100, 100), 5, 5, 2**63 - 1]
    rows = [(owner, [7, *rng.choices(range(-400, 400), k=5)]) for owner in owners] + [
        (200, [])
    ]

    def extract_records(batches):
        for owner, keys in iter_rows(batches):
            yield np.array([(key, owner) for key in keys], record_dtype)

    def to_batches(shared):
        records = shared.records
        first_owners = shared.firsts["owner"]
        yield pa.record_batch(
            [records["key"], records["owner"], first_owners, *shared[2:]], list("abcde")
        )

    df = create_local_df(spark, rows, "owner long, keys array<long>").repartition(5)
    schema = "a long, b long, c long, d long, e long"
    actual = aggregate_shared_keys(
        df, extract_records, record_dtype, 1200, to_batches, schema
    ).collect()
    owners_by_key = defaultdict(tuple)
    for owner, keys in sorted(rows):
        for key in keys:
            owners_by_key[key] += (owner,)
    shared_keys = {
        key: group for key, group in owners_by_key.items() if group[0] != group[-1]
    }
    expected = [
        (key, owner, group[0], len(group))
        for key, group in shared_keys.items()
        for owner in group
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    owner_set_ids = {(shared_keys[row.a], row.e) for row in actual}
    assert (
        len(owner_set_ids)
        == len(set(shared_keys.values()))
        == len({row.e for row in actual})
    )


@pytest.mark.parametrize(("max_words", "most"), [(2**20, 700), (8, 4000), (1, 10_000)])
def test_split_by_owner_has_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, max_words, most
):
    monkeypatch.setattr(documents, "MAX_FILTER_WORDS", max_words)
    splits = split_by_owner(spark.range(10_000), "id", spark.range(0, 10_000, 50))
    candidate_ids, excluded_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + excluded_ids) == list(range(10_000))
    assert (
        set(range(0, 10_000, 50)) <= set(candidate_ids) and len(candidate_ids) <= most
    )


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    fact_df = spark.range(6000).selectExpr("id", "array(id, 1L, NULL)[id % 3] AS key")
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(fact_df, lookup_df, ["key"], spread_by=["id"])
    rows = sorted(joined_df.select("id", "value", spark_partition_id()).collect())
    assert [row[:2] for row in rows] == [
        (n, (-n, -1, None)[n % 3]) for n in range(6000)
    ]
    assert max(Counter(row[2] for row in rows).values()) < 2000
