"""Tests for the language and quality models: brute-force inference checks and held-out accuracy."""

import itertools
import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from pricepanel.llm import queries
from pricepanel.llm.crf import forward_backward
from pricepanel.llm.language import LanguageIdentifier
from pricepanel.llm.quality import QualityClassifier
from pricepanel.llm.sampling import sample_labelled_texts
from pricepanel.runtime.session import create_local_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 80, lang), lang, None)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    return LanguageIdentifier.fit(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), steps=60
    )


def mix_hash(value):
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def plain_hash(text):
    terms = (
        byte * pow(0x9E3779B97F4A7C15, i, 2**64) for i, byte in enumerate(text.encode())
    )
    return mix_hash(sum(terms) % 2**64)


def reference_hashes(word, ngram_sizes, affix_sizes=()):
    """Hash a word, its character n-grams and its affixes without vectorization."""
    padded = f" {word} "
    features = [
        padded,
        *(padded[i : i + n] for n in ngram_sizes for i in range(len(padded) - n + 1)),
    ]
    affixes = [
        affix for n in affix_sizes for affix in (padded[: n + 1], padded[-n - 1 :])
    ]
    return [
        *map(plain_hash, features),
        *(2**64 - 1 - plain_hash(affix) for affix in affixes),
    ]


def reference_buckets(hashes, n_buckets):
    return [(value >> 32) * n_buckets >> 32 for value in hashes]


def reference_language(crf, text):
    """Compute a text's language and score by enumerating every label sequence of each line."""
    marginal_sums = np.zeros(len(crf.languages))
    lexicon = crf.lexicon.to_pylist()
    for line in text.split("\n"):
        emissions = []
        for word in filter(
            None, ("".join(filter(str.isalpha, w)) for w in line.lower().split())
        ):
            hashes = reference_hashes(word, (1, 2, 3), (2, 3, 4))
            feature_weights = crf.feature_weights
            weights = feature_weights[
                :, reference_buckets(hashes, feature_weights.shape[1])
            ]
            lexicon_features = crf.listed[
                lexicon.index(word) if word in lexicon else -1
            ]
            emissions.append(
                weights.sum(axis=1, dtype=float)
                + lexicon_features @ crf.lexicon_weights
            )
        paths = np.array(
            list(itertools.product(range(len(marginal_sums)), repeat=len(emissions)))
        )
        emission_sums = np.array(emissions)[np.arange(len(emissions)), paths].sum(
            axis=1
        )
        path_weights = np.exp(
            emission_sums + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        np.add.at(marginal_sums, paths, path_weights[:, None] / path_weights.sum())
    return (
        crf.languages[marginal_sums.argmax()],
        marginal_sums.max() / marginal_sums.sum(),
    )


def test_language_predictions_match_brute_force(spark, identifier):
    rng = random.Random(5)
    syllables = " ".join(SYLLABLES.values()).split()

    def generate_line():
        return " 7 ".join(
            "".join(rng.choices(syllables, k=2)).title() + "," for _ in range(5)
        )

    texts = ["\n".join(generate_line() for _ in range(3)) for _ in range(20)]
    for row in identifier.identify(make_documents_df(spark, texts)).collect():
        language, score = reference_language(identifier.field, row.text)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-4))


def test_ties_resolve_to_first_language(spark, identifier):
    weight_names = ("feature_weights", "lexicon_weights", "transitions")
    zeroed_crf = replace(
        identifier.field,
        **{name: 0 * vars(identifier.field)[name] for name in weight_names},
    )
    row = (
        LanguageIdentifier(zeroed_crf)
        .identify(make_documents_df(spark, ["жило ства"]))
        .first()
    )
    assert (row.lang_pred, row.score) == ("aa", 0.333333)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 3])
    transitions = rng.normal(size=(3, 3))
    potentials = rng.random((lengths.sum(), 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros((3, 3))
    for word_indices in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(word_indices))))
        transition_weights = np.exp(
            transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        weights = potentials[word_indices, paths].prod(axis=1) * transition_weights
        for path, prob in zip(paths, weights / weights.sum()):
            marginals[word_indices, path] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)
    actual = forward_backward(potentials, lengths, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_labels_words_in_code_switched_text(spark, identifier):
    rng = random.Random(2)
    expected_langs = [
        lang
        for lang in rng.choices([*SYLLABLES], k=60)
        for _ in range(rng.randint(2, 6))
    ]
    text = " 42 ".join(
        generate_text(rng, 1, lang).title() + "," for lang in expected_langs
    )
    words = (
        identifier.label_words(make_documents_df(spark, [text]))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in words] == list(range(len(expected_langs)))
    assert (
        np.mean([row.lang_pred == lang for row, lang in zip(words, expected_langs)])
        > 0.98
    )
    transitions = identifier.field.transitions
    assert (transitions.argmax(axis=1) == np.arange(len(transitions))).all()


def test_filter_drops_only_texts_without_dominant_language(spark, identifier):
    rng = random.Random(3)
    mixed_text = " ".join(generate_text(rng, 20, lang) for lang in SYLLABLES)
    identifiable_texts = [
        generate_text(rng, 3, "cc"),
        f"{mixed_text} {generate_text(rng, 40)}",
    ]
    docs = make_documents_df(spark, [*identifiable_texts, mixed_text, "1 + 1", None])
    assert sorted(identifier.keep_identified(docs).collect()) == docs.take(2)


def test_models_fit_without_labels_return_default_predictions(spark):
    docs = make_documents_df(spark, ["some words"])
    unlabelled = docs.selectExpr(
        "doc_id", "text", "string(NULL) AS lang", "int(NULL) AS quality"
    )
    assert LanguageIdentifier.fit(unlabelled).identify(docs).first().lang_pred == "und"
    assert QualityClassifier.fit(docs, unlabelled).score(docs).first().score == 0.5


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    docs = queries.read(spark, medium_dir, "documents")
    rows = queries.document_languages(spark, medium_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_quality_auc_and_accuracy_on_held_out_documents(spark, medium_dir):
    labels = queries.read(spark, medium_dir, "labels")
    held_out_df = (
        queries.document_quality(spark, medium_dir)
        .join(labels, "doc_id")
        .where("held_out")
    )
    held_out_df = held_out_df.toPandas()
    pos_scores, neg_scores = (
        held_out_df.score[held_out_df.quality == label].to_numpy() for label in (1, 0)
    )
    assert (pos_scores[:, None] > neg_scores).mean() > 0.9
    assert (held_out_df.predicted == held_out_df.quality).mean() > max(
        0.9, held_out_df.quality.mean()
    )


def test_quality_score_is_softmax_of_mean_embedding(spark):
    rng = np.random.default_rng(0)
    model = QualityClassifier(
        *(rng.normal(size=shape) for shape in [(512, 4), (4, 2), 2])
    )
    texts = ["", "a", "Ölzäh zäh zäh!", generate_text(random.Random(0), 300, "cc")]

    def mean_embedding(text):
        hashes, prev_hash = [], 0
        for word in text.split():
            word_hashes = reference_hashes(word, (2, 3, 4))
            hashes = [
                *hashes,
                *word_hashes,
                mix_hash((word_hashes[0] - prev_hash) % 2**64),
            ]
            prev_hash = word_hashes[0]
        return model.vectors[reference_buckets(hashes, 512)].sum(axis=0) / max(
            len(hashes), 1
        )

    exp_logits = np.exp(
        [mean_embedding(text) @ model.output + model.bias for text in texts]
    )
    scores = [
        row.score
        for row in sorted(model.score(make_documents_df(spark, texts)).collect())
    ]
    assert scores == pytest.approx(exp_logits[:, 1] / exp_logits.sum(axis=1), rel=1e-5)


def test_sample_is_bounded_and_includes_rare_labels(spark):
    docs = make_documents_df(spark, ["x" * 5000, *[f"text {i:05}" for i in range(999)]])
    labels = docs.selectExpr("doc_id", "doc_id < 5 AS label")
    settings = {"max_rows": 40, "max_bytes": 300, "seed": 0, "balanced": True}
    texts, sampled_labels = sample_labelled_texts(docs, labels, **settings)
    assert (len(texts), sum(sampled_labels)) == (30, 4)
    assert sample_labelled_texts(docs.repartition(3), labels, **settings) == (
        texts,
        sampled_labels,
    )


def test_save_load_round_trip_preserves_predictions(spark, identifier, tmp_path):
    rng, model_dir = random.Random(4), str(tmp_path)
    docs = make_documents_df(
        spark, [None, *(generate_text(rng, 9, lang) for lang in SYLLABLES)]
    )
    for model in identifier, LanguageIdentifier(None):
        model.save(spark, model_dir)
        loaded = LanguageIdentifier.load(spark, model_dir)
        assert loaded.identify(docs).collect() == model.identify(docs).collect()
    with pytest.raises(ValueError, match="no quality model"):
        QualityClassifier.load(spark, model_dir)
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    model = QualityClassifier.fit(docs, labels, buckets=512, updates=50)
    model.save(spark, model_dir)
    loaded = QualityClassifier.load(spark, model_dir)
    assert loaded.score(docs).collect() == model.score(docs).collect()
