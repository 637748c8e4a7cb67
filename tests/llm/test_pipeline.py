"""Test the corpus pipeline stages, individually and chained end to end."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pricepanel.llm.language import LanguageIdentifier
from pricepanel.llm.tokens import Tokenizer, read_vocabulary
from pricepanel.runtime.session import create_local_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def test_pipeline_end_to_end(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 30
    texts = [generate_text(rng, rng.randint(100, 200), lang) for lang in languages]
    passage = f"[{generate_text(rng, 70)}]"
    injected_texts = {0: texts[0] + passage, 3: passage + texts[3]}
    injected_texts |= {90: texts[6].upper(), 91: "1 2", 92: None}
    rows = [
        (
            doc_id,
            text,
            languages[doc_id % 90],
            f"source {doc_id % 2}",
            text and len(text),
        )
        for doc_id, text in (dict(enumerate(texts)) | injected_texts).items()
    ]
    docs = create_local_df(spark, rows, f"{DOCUMENTS_SCHEMA}, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = []
    original_settle_step = corpus_pipeline.settle_step
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.glob("scratch-*"))

    def record_stage_result(stage):
        results.append(original_settle_step(stage))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "settle_step", record_stage_result)
    assert corpus_pipeline.run(spark, str(tmp_path)) is results[-1]
    assert len(set(checkpoint_dir.glob("scratch-*")) - existing_tables) == len(results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    identified, deduplicated, stripped, mixed, packed = (
        sorted(result.collect()) for result in results
    )

    assert identified == rows[:91]
    assert deduplicated == rows[:90]
    expected_texts = [injected_texts[0], *texts[1:]]
    assert [(row.text, row.n_chars) for row in stripped] == [
        (text, len(text)) for text in expected_texts
    ]
    word_counts = [
        sum(len(row.text.split()) for row in stage_rows)
        for stage_rows in (stripped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)
    tokenizer = Tokenizer(read_vocabulary())
    token_count_diffs = Counter()
    for row, token_ids in zip(
        mixed, tokenizer.encode([row.text.encode() for row in mixed])
    ):
        token_count_diffs[row.doc_id] += len(token_ids)
    for row in packed:
        token_count_diffs[row.doc_id] -= len(row.tokens)
    assert set(token_count_diffs.values()) == {0}


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    extra_columns = dict.fromkeys(
        "row key owner spans copies stays _word with.dot".split(), lit("mine")
    )
    docs = create_local_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA).withColumn(
        "n_chars", lit(None).cast("long")
    )
    docs.withColumns(extra_columns).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_known_languages, [5, 6, 7, 7, 8, 8, None, -9]),
        (corpus_pipeline.drop_near_duplicates, [1, 4, 5, 6, 7, 8, -9]),
        (corpus_pipeline.cut_repeats, [4, 5, 6, 7, 7, 8, 8, None, -9]),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, odd_docs, stage, kept):
    result_df = stage(spark, odd_docs, "")
    assert result_df.dtypes == odd_docs.dtypes
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(kept)


def test_mixing_and_packing_handle_edge_case_rows(spark, odd_docs):
    mixed_df = corpus_pipeline.mix_sources(spark, odd_docs, "")
    assert mixed_df.dtypes == odd_docs.dtypes
    # The other sources are so small relative to the very long text that they hit the upsampling cap.
    counts = Counter(
        row.doc_id for row in mixed_df.filter("source != 'books'").collect()
    )
    assert counts == {2: 2, 6: 2, 7: 4, 8: 4, None: 2, -9: 2}
    packed = corpus_pipeline.pack(spark, odd_docs, "").filter("part = 0").collect()
    assert Counter(row.doc_id for row in packed) == Counter(
        row[0] for row in make_edge_case_rows()
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, odd_docs, stage):
    assert stage(spark, odd_docs.filter("false"), "").collect() == []


def test_distinguishes_rows_with_same_id_and_text(spark):
    rows = [(1, "the same words", lang, "web") for lang in ("en", "fr")]
    mixed_df = corpus_pipeline.mix_sources(
        spark, create_local_df(spark, rows, DOCUMENTS_SCHEMA), ""
    )
    assert {row.lang for row in mixed_df.collect()} == {"en", "fr"}
    input_dfs = (
        create_local_df(spark, rows[::step], DOCUMENTS_SCHEMA).coalesce(1)
        for step in (1, -1)
    )
    forward_df, reversed_df = (
        corpus_pipeline.drop_near_duplicates(spark, df, "") for df in input_dfs
    )
    assert forward_df.collect() == [reversed_df.first()]


def test_language_filter_does_not_drop_entire_unlabelled_crawl(
    spark, configure, tmp_path, caplog
):
    rng = random.Random(2)
    multilingual_text = "\n".join(generate_text(rng, 60, lang) for lang in SYLLABLES)
    crawl_df = make_documents_df(
        spark, [generate_text(rng, 50), multilingual_text, "1 2"]
    ).withColumn("lang", lit(None))

    def get_retained_ids():
        rows = corpus_pipeline.keep_known_languages(spark, crawl_df, "").collect()
        return sorted(row.doc_id for row in rows)

    assert get_retained_ids() == [0, 1] and "no language is known" in caplog.text
    training_rows = [
        (n, generate_text(rng, 99, lang), lang, None)
        for n, lang in enumerate([*SYLLABLES] * 9)
    ]
    LanguageIdentifier.fit(
        create_local_df(spark, training_rows, DOCUMENTS_SCHEMA)
    ).save(spark, str(tmp_path))
    configure({corpus_pipeline.LANGUAGE_MODEL_SETTING: str(tmp_path)})
    assert get_retained_ids() == [0]
