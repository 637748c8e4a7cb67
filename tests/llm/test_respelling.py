"""Test spelling normalization of document text. All texts and typos are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from pricepanel.llm.respelling import normalize_spelling
from pricepanel.llm.spelling import explode_words, find_spelling_variants
from pricepanel.operators import joins
from pricepanel.runtime.session import create_local_df
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

VARIANTS_SCHEMA = "word string, root string"


@pytest.mark.parametrize("broadcast_rows", [0, 1000], ids=["shuffled", "broadcast"])
def test_corrects_injected_typos(spark, configure, monkeypatch, broadcast_rows):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    vocabulary = "harbour lantern kitchen village größere citadelle".split()
    clean = [rng.choices(vocabulary, k=30) for _ in range(60)]
    noisy = [
        [w[:3] + "x" + w[4:] if rng.random() < 0.04 else w for w in words]
        for words in clean
    ]
    docs = make_documents_df(spark, map(", ".join, noisy))
    normalized_df = normalize_spelling(
        docs, find_spelling_variants(explode_words(docs), min_count=1)
    )
    expected = [
        (
            doc_id,
            ", ".join(clean_words),
            sum(a != b for a, b in zip(clean_words, noisy_words)),
        )
        for doc_id, (clean_words, noisy_words) in enumerate(zip(clean, noisy))
    ]
    assert {min(n, 1) for *_, n in expected} == {0, 1}
    assert_same_rows(
        collect_tuples(normalized_df.select("doc_id", "text", "n_respelled")), expected
    )


def test_preserves_case_and_replaces_only_whole_words(spark):
    pairs = [
        ("colur", "colour"),
        ("colur", "colure"),
        ("École", "école"),
        (None, "a"),
        ("a", None),
    ]
    docs = make_documents_df(spark, ["Colur,\tCOLUR 2colur😀 colurs a École"])
    (row,) = normalize_spelling(
        docs, create_local_df(spark, pairs, VARIANTS_SCHEMA)
    ).collect()
    assert (row.text, row.n_respelled) == (
        "Colour,\tCOLOUR 2colour😀 colurs a École",
        3,
    )


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = make_edge_case_rows()
    words = {*generate_text(random.Random(5), 40).split(), "one", "tzöl"}
    variants_df = create_local_df(
        spark, [(word, "x") for word in words], VARIANTS_SCHEMA
    )
    conflicting_columns = dict.fromkeys(
        ["key", "row", "roots", "word", "result", "n_respelled"], lit("own")
    )
    docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )
    expected = []
    for doc_id, text, *rest in rows:
        text, n = re.subn(rf"\b({'|'.join(words)})\b", "x", text) if text else (text, 0)
        expected.append((doc_id, text, *rest, *["own"] * 5, n))
    assert_same_rows(collect_tuples(normalize_spelling(docs, variants_df)), expected)
    assert normalize_spelling(docs.filter("false"), variants_df).collect() == []
    assert normalize_spelling(docs, variants_df.filter("false")).filter(
        "n_respelled = 0"
    ).count() == len(rows)
