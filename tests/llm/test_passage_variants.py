"""Test near-duplicate detection among many variants of one passage. All texts are synthetic."""

import random
import time

import numpy as np
import pytest

from pricepanel.llm import census
from pricepanel.llm.compact_windows import (
    hash_text_shingles,
    find_similar_spans,
    word_hashes,
    word_offsets,
)
from pricepanel.llm.passage_dedup import remove_repeated_passages
from pricepanel.llm.passages import PassageConfig, QuerySegment
from tests.llm.corpora import make_documents_df, apply_random_edits, generate_text


def replace_words(text, replacements):
    return " ".join(replacements.get(i, word) for i, word in enumerate(text.split()))


def test_attributes_duplicates_to_correct_source_among_many_variants(spark):
    template = generate_text(random.Random(6), 56, "bb")
    # Similarity is 0.82 after one edit and 0.68 after two.
    variants = [replace_words(template, {20: f"own{i}"}) for i in range(300)]
    near_duplicates = [
        replace_words(variant, {35: f"new{i}"}) for i, variant in enumerate(variants)
    ]
    docs = make_documents_df(spark, [template, *variants, *near_duplicates])
    rows = sorted(remove_repeated_passages(docs).collect())
    assert [row.text for row in rows] == [template, *[""] * 600]
    assert [row.source_ids for row in rows[301:]] == [[i] for i in range(1, 301)]


def test_keeps_many_dissimilar_variants(spark):
    template = generate_text(random.Random(7), 56, "bb")
    dissimilar = [
        replace_words(template, {15: f"a{i}", 28: f"b{i}", 40: f"c{i}"})
        for i in range(300)
    ]
    near_duplicates = [replace_words(template, {28: f"new{i}"}) for i in range(3)]
    texts = [*dissimilar, template, *near_duplicates]
    rows = sorted(remove_repeated_passages(make_documents_df(spark, texts)).collect())
    assert [row.text for row in rows] == [*dissimilar, template, "", "", ""]


@pytest.mark.parametrize("shingle_words", [1, 2, 3, 5])
def test_prefilter_has_no_false_negatives(shingle_words):
    rng = random.Random(shingle_words)

    def make_variant_hashes(words, vocabulary):
        for _ in range(rng.randint(0, 3)):
            i, j = sorted(rng.choices(range(len(words)), k=2))
            inserted_words = rng.choices(vocabulary, k=rng.randint(0, 2))
            edited_words = words[:i] + inserted_words + words[i + rng.randint(0, 2) :]
            words = rng.choice([edited_words, words[:i] + words[j:] + words[i:j]])
        return word_hashes(" ".join(words).encode())

    for _ in range(1000):
        config = PassageConfig(
            rng.randint(8, 30), shingle_words, rng.choice([0.5, 0.6, 0.7, 0.8])
        )
        vocabulary = generate_text(rng, rng.choice([3, 8, 30, 200])).split()
        template = rng.choices(vocabulary, k=50)
        query, source, other_source = (
            QuerySegment(config, make_variant_hashes(template, vocabulary))
            for _ in range(3)
        )
        is_shared = np.isin(query.tokens, source.tokens)
        thresholds = (config.width, config.similarity)
        is_candidate = query.hopeful(is_shared) & query.hopeful(
            is_shared | np.isin(query.tokens, other_source.tokens)
        )
        for start, stop, _ in find_similar_spans(
            query.tokens, source.tokens, *thresholds
        ):
            assert (is_candidate >= is_shared)[start:stop].all()


def compare_all_pairs(texts, rows):
    """Evaluate deduplication results by comparing every text with every earlier one.

    Return the recall (the fraction of shingles shared by a passage and its source that had at least
    one word removed) and the number of words removed outside any duplicate passage."""
    shingles_by_text = [hash_text_shingles(t.encode(), 5) for t in texts]
    n_repeated = 0
    n_detected = 0
    n_false_positives = 0
    for index, (shingles, row) in enumerate(zip(shingles_by_text, rows, strict=True)):
        offsets = word_offsets(texts[index].encode())[:-1]
        is_repeated, (is_removable, is_removed) = np.zeros(
            len(shingles), bool
        ), np.zeros((2, len(offsets)), bool)
        for source_shingles in shingles_by_text[:index]:
            for start, stop, _ in find_similar_spans(
                shingles, source_shingles, 46, 0.8
            ):
                is_repeated[start:stop] |= np.isin(
                    shingles[start:stop], source_shingles
                )
                is_removable[start : stop + 4] = True
        for start, stop in row.spans:
            is_removed |= (start <= offsets) & (offsets < stop)
        n_repeated += is_repeated.sum()
        n_detected += sum(is_removed[i : i + 5].any() for i in is_repeated.nonzero()[0])
        n_false_positives += (is_removed & ~is_removable).sum()
    return n_detected / n_repeated, n_false_positives


@pytest.mark.parametrize(("exact", "least"), [(False, 0.97), (True, 1)])
def test_recall_against_all_pairs_comparison(spark, monkeypatch, exact, least):
    monkeypatch.setattr(census, "SHARD_RECORDS", 1000)
    rng = random.Random(9)
    versions = [generate_text(rng, rng.randint(60, 200), "bb") for _ in range(8)]
    texts = []
    for _ in range(160):
        versions.append(
            apply_random_edits(rng, rng.choice(versions), rng.randint(0, 8))
        )
        words = versions[-1].split()[rng.randint(0, 10) :]
        texts.append(
            " ".join(
                [generate_text(rng, rng.randint(1, 60)), *words, generate_text(rng, 20)]
            )
        )
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), PassageConfig(exact=exact)
    )
    recall, n_false_positives = compare_all_pairs(texts, sorted(result_df.collect()))
    assert recall >= least and n_false_positives == 0


def test_compares_long_repetitive_near_duplicates_within_time_limit():
    rng = random.Random(10)
    lines = [generate_text(rng, 10) for _ in range(10)]
    for repeated_lines in lines * 200, rng.choices(lines, k=2000):
        source_text, query_text = (
            apply_random_edits(rng, " ".join(repeated_lines), 100).encode()
            for _ in range(2)
        )
        segment = QuerySegment(PassageConfig(), word_hashes(query_text))
        start_time = time.process_time()
        assert list(segment.cut_like(hash_text_shingles(source_text, 5)))
        assert segment.whole.mean() < 0.01 and time.process_time() - start_time < 10
