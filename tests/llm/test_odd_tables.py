"""Test every operator on edge-case rows, conflicting column names and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from pricepanel.llm.language import LanguageIdentifier
from pricepanel.llm.mixing import build_mix_plan, mix_sources, cyclic_weights
from pricepanel.llm.packing import pack_documents
from pricepanel.llm.passage_dedup import remove_repeated_passages
from pricepanel.llm.quality import QualityClassifier
from pricepanel.llm.simhash import drop_near_duplicates, simhash_components
from pricepanel.llm.suffix_dedup import remove_repeats, strip_repeated_text
from pricepanel.runtime.session import create_local_df
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_rows

CONFLICTING_COLUMNS = "row key shard size score spans fingerprint copies owner base bucket label draw".split()
EDGE_CASE_ROWS = make_edge_case_rows()
ID_COUNTS = Counter(row[0] for row in EDGE_CASE_ROWS)
UNIFORM_WEIGHTS = cyclic_weights([1])


def _score_quality(docs):
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    return QualityClassifier.fit(docs, labels, updates=200).score(docs)


def _identify_languages(docs):
    return LanguageIdentifier.fit(docs, steps=20).identify(docs)


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    extra_columns = {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    create_local_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).withColumns(
        extra_columns
    ).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    "operator",
    [
        drop_near_duplicates,
        lambda docs: mix_sources(docs, UNIFORM_WEIGHTS),
        pack_documents,
        _identify_languages,
        remove_repeats,
        _score_quality,
        remove_repeated_passages,
    ],
)
def test_empty_input_returns_no_rows(docs, operator):
    assert operator(docs.filter("false")).collect() == []


def test_simhash(docs):
    rows = simhash_components(docs).collect()
    assert Counter(row.doc_id for row in rows) == ID_COUNTS
    assert {row[1:] for row in rows if row.doc_id in (1, 2, 3)} == {(0, 1)}
    assert [row.component_id for row in rows if row.doc_id is None] == [None]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -9,
        1,
        4,
        5,
        6,
        7,
        8,
    ]


def test_mixing(docs):
    plan = build_mix_plan(docs, UNIFORM_WEIGHTS, budget=1.5).collect()
    assert Counter(row.doc_id for row in plan) == ID_COUNTS
    assert {row["size"] for row in plan if row.doc_id in (1, 2, 3)} == {0}
    assert {(row.target, row.copies) for row in plan if row.source is None} == {(0, 0)}
    mixed_df = mix_sources(docs, UNIFORM_WEIGHTS, budget=1.5)
    assert mixed_df.columns == docs.columns
    planned_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_counts


def test_packing(docs):
    rows = pack_documents(docs).collect()
    assert Counter(row.doc_id for row in rows if row.part == 0) == ID_COUNTS
    assert {row.doc_id for row in rows if row.batch_id is None} == {1, 2}
    batch_slots = [(row.batch_id, row.slot) for row in rows if row.n_tokens]
    assert len(set(batch_slots)) == len(batch_slots)


def test_language(docs):
    rows = _identify_languages(docs).collect()
    assert Counter(row.doc_id for row in rows) == ID_COUNTS
    assert {row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)} == {
        1,
        2,
        3,
        4,
    }
    assert [row.lang_pred for row in rows if row.doc_id == 5] == ["aa"]
    assert {row.key for row in rows} == {"mine"}


def test_quality(docs):
    rows = _score_quality(docs).collect()
    assert Counter(row.doc_id for row in rows) == ID_COUNTS
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if row.doc_id in (1, 2, 3)}) == 1


def test_suffix_dedup(docs):
    stripped_df = strip_repeated_text(docs)
    assert stripped_df.columns == docs.columns
    expected = [
        (doc_id, "" if doc_id in (6, 7) else text)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter((row.doc_id, row.text) for row in stripped_df.collect()) == Counter(
        expected
    )


def test_passage_dedup(docs):
    rows = remove_repeated_passages(docs).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert not any(row.spans or row.repeated for row in rows)
