"""Tests for the as-of join of captures to URL blocklists and allowlists, using synthetic data."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from pricepanel.llm.url_lists import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from pricepanel.operators import joins


def make_timestamp(day):
    return day and datetime(2024, 1, day)


def make_events_df(spark, *rows):
    timestamped_rows = [(*row[:3], make_timestamp(row[3])) for row in rows]
    schema = "list_name string, pattern string, action string, effective_at timestamp"
    return spark.createDataFrame(timestamped_rows, schema)


def make_captures_df(spark, *rows):
    indexed_rows = [(i, url, make_timestamp(day)) for i, (url, day) in enumerate(rows)]
    return spark.createDataFrame(
        indexed_rows, "id long, url string, fetched_at timestamp"
    )


def test_builds_validity_intervals_from_events(spark):
    events_df = make_events_df(
        spark,
        ("ads", "Bad.test", "block", 2),
        ("ads", "bad.test/", "block", 3),
        ("ads", "bad.test", "remove", 5),
        ("ads", "bad.test", "allow", 7),
        ("ads", "bad.test", "block", 7),
        (None, "old.test", "allow", None),
        ("ads", None, "block", 1),
        ("ads", "odd.test", None, 1),
    )
    intervals_df = build_validity_intervals(events_df).select(
        "entry", "action", "valid_from", "valid_to"
    )
    assert sorted(intervals_df.collect()) == [
        ("bad.test", "block", make_timestamp(2), make_timestamp(5)),
        ("bad.test", "block", make_timestamp(7), None),
        ("old.test", "allow", None, None),
    ]


def test_classify_captures_assigns_expected_verdicts(spark):
    events_df = make_events_df(
        spark,
        ("ads", "bad.test", "block", 5),
        ("ads", "bad.test", "remove", 10),
        ("appeals", "bad.test/good", "allow", 7),
        ("hosts", "10.0.0.1", "block", None),
        ("hosts", "0.0.2", "block", None),
    )
    cases = {
        ("http://bad.test/", 4): "unlisted",
        ("http://bad.test/", 5): "blocked",
        ("http://bad.test/", 10): "unlisted",
        ("http://bad.test/", None): "unlisted",
        (" HTTPS://someone@WWW.Bad.Test.:8080?x=/good ", 8): "blocked",
        ("http://notbad.test/", 8): "unlisted",
        ("http://bad.test@fine.test/bad.test", 8): "unlisted",
        ("http://bad.test/good/page", 6): "blocked",
        ("http://bad.test//%67ood/page#top", 8): "allowed",
        ("http://bad.test/goodness%", 8): "blocked",
        ("bad.test" + "/deep" * 50_000, 8): "blocked",
        ("http://10.0.0.1/", None): "blocked",
        ("http://10.0.0.2/", 8): "unlisted",
        ("http://[::1]:80/", 8): "unlisted",
        ("http:///path", 8): "invalid",
        ("not a url", 8): "invalid",
        ("", 8): "invalid",
        (None, 8): "invalid",
    }
    duplicated_df = make_captures_df(spark, *cases).union(
        make_captures_df(spark, *cases)
    )
    name_collision_df = duplicated_df.withColumns(
        dict.fromkeys(["verdict", "visit", "labels", "row"], lit(0))
    )
    rows = classify_captures(name_collision_df, events_df).orderBy("id").collect()
    assert rows[::2] == rows[1::2]
    assert [row.verdict for row in rows[::2]] == list(cases.values())
    assert all(row.kept == (row.verdict in ("allowed", "unlisted")) for row in rows)
    assert {(row.visit, row.labels, row.row) for row in rows} == {(0, 0, 0)}


def test_classify_captures_handles_empty_inputs(spark):
    assert (
        classify_captures(
            make_captures_df(spark), make_events_df(spark, ("a", "x.test", "block", 1))
        ).count()
        == 0
    )
    assert (
        classify_captures(make_captures_df(spark, ("x.test", 1)), make_events_df(spark))
        .first()
        .kept
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_verdicts_match_event_replay(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(8)
    hosts = ["a.test", "m.a.test", "x.m.a.test", "b.test"]
    paths = ["", "/p", "/p/q", "/r"]
    events = [
        (rng.randint(1, 28), rng.randrange(3), *map(rng.choice, ["LM", hosts, paths]))
        for _ in range(70)
    ]
    captures = [
        (host, path, fetch_day)
        for host in hosts
        for path in paths
        for fetch_day in range(1, 29)
    ]

    def replay_events(host, path, fetch_day):
        state = {
            tuple(entry): action
            for day, action, *entry in sorted(events)
            if day <= fetch_day
        }
        matching_rules = [
            (len(domain), len(prefix), action)
            for (_, domain, prefix), action in state.items()
            if action
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{prefix}/")
        ]
        return ["unlisted", "allowed", "blocked"][max(matching_rules, default=[0])[-1]]

    event_rows = [
        (name, host + path, ACTIONS[action], day)
        for day, action, name, host, path in events
    ]
    captures_df = make_captures_df(
        spark,
        *((f"https://{host}{path}", fetch_day) for host, path, fetch_day in captures),
    )
    rows = (
        classify_captures(captures_df, make_events_df(spark, *event_rows))
        .orderBy("id")
        .collect()
    )
    assert [row.verdict for row in rows] == [
        replay_events(*capture) for capture in captures
    ]
