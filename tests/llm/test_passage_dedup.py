"""Test compact windows against brute force, and passage deduplication on injected duplicates."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from pricepanel.llm import queries
from pricepanel.llm.compact_windows import (
    compact_windows,
    find_covered_intervals,
    rehash_tokens,
)
from pricepanel.llm.passage_dedup import remove_repeated_passages
from tests.llm.corpora import make_documents_df, apply_random_edits, generate_text


def run_passage_dedup(spark, texts):
    return sorted(remove_repeated_passages(make_documents_df(spark, texts)).collect())


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=25), max_size=3), st.integers(2, 6)
)
def test_each_long_span_maps_to_one_window_with_its_min_hash(texts, width):
    hashes = rehash_tokens(np.array(sum(texts, []), np.uint64), 0)
    offsets = np.cumsum([0, *map(len, texts)])
    starts, centres, stops = compact_windows(hashes, offsets, width)
    for text_start, text_stop in pairwise(offsets):
        for i in range(text_start, text_stop):
            for j in range(i + width, text_stop + 1):
                contains_span = (
                    (starts <= i) & (i <= centres) & (centres < j) & (j <= stops)
                )
                assert hashes[centres[contains_span]].tolist() == [hashes[i:j].min()]


@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 8)), max_size=12),
    st.integers(1, 4),
)
def test_covered_intervals(intervals, min_depth):
    starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    positions = np.arange(30)[:, None]
    is_covered = ((starts <= positions) & (positions < starts + lengths)).sum(
        axis=1
    ) >= min_depth
    boundaries = np.flatnonzero(np.diff(is_covered, prepend=False))
    assert (
        np.transpose(find_covered_intervals(starts, starts + lengths, min_depth))
        .ravel()
        .tolist()
        == boundaries.tolist()
    )


def test_removes_only_later_duplicates(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 50, "cc")
    too_short = generate_text(rng, 49, "bb")
    contexts = [
        (f"{generate_text(rng, 70)} a{i}\n", f"b{i} {generate_text(rng, 70)}")
        for i in range(60)
    ]
    texts = [f"{prefix}{passage} {suffix}" for prefix, suffix in contexts[:40]]
    texts += [f"{prefix}{too_short} {suffix}" for prefix, suffix in contexts[40:]]
    texts += [
        texts[-1].upper().translate(str.maketrans("ÄÖ", "äö")),
        f"{generate_text(rng, 60)} " * 2,
    ]
    rows = run_passage_dedup(spark, texts)
    stripped_texts = [prefix + suffix for prefix, suffix in contexts[1:40]]
    assert [row.text for row in rows] == [
        texts[0],
        *stripped_texts,
        *texts[40:60],
        "",
        texts[-1],
    ]
    assert [row.source_ids for row in rows[:40]] == [[], *[[0]] * 39]
    assert [row.doc_id for row in rows if row.repeated] == [*range(40), 59, 60]


def test_removes_near_duplicates_and_keeps_dissimilar_passages(spark):
    rng = random.Random(2)
    passages = [generate_text(rng, 200, "bb") for _ in range(60)]
    # Each edit changes up to five of 196 shingles, so three edits keep the similarity above 0.85.
    near_duplicates = [
        f"{generate_text(rng, 50)} {apply_random_edits(rng, passage, 3)} {generate_text(rng, 50)}"
        for passage in passages
    ]
    dissimilar = [
        " ".join(word if i % 12 else "other" for i, word in enumerate(passage.split()))
        for passage in passages
    ]
    rows = run_passage_dedup(spark, [*passages, *near_duplicates, *dissimilar])
    assert [row.source_ids for row in rows[60:120]] == [[i] for i in range(60)]
    assert all(100 <= len(row.text.split()) <= 115 for row in rows[60:120])
    assert not any(row.n_removed for row in rows[:60] + rows[120:])


def test_detects_exact_duplicate_despite_earlier_fragments(spark):
    rng = random.Random(3)
    words = generate_text(rng, 60).split()
    fragments = [
        f"{' '.join(words[i : i + 8])} {generate_text(rng, 42, 'bb')}"
        for i in range(54)
    ] * 3
    fragments = [apply_random_edits(rng, text, 1) for text in fragments]
    rows = run_passage_dedup(spark, [*fragments, " ".join(words), " ".join(words)])
    assert [row.text for row in rows[-2:]] == [" ".join(words), ""]


def test_detects_near_duplicate_despite_earlier_fragments(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 300)
    words = passage.split()
    # Each shingle also occurs in a fragment with so few distinct shingles that most hash
    # functions select it as a min-hash.
    fragments = [
        " ".join(words[i : i + 8] + words[i + 7 : i + 8] * 50) for i in range(293)
    ]
    rows = run_passage_dedup(
        spark, [*fragments, passage, apply_random_edits(rng, passage, 4)]
    )
    assert rows[-2].text == passage
    assert rows[-1].source_ids == [len(fragments)] and len(rows[-1].text.split()) <= 10


def test_detects_chained_near_duplicates(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(40):
        words = generate_text(rng, 56, "bb").split()
        # Similarity is 0.82 after one edit and 0.68 after two.
        for position in (20, 35, 0):
            texts.append(" ".join(words))
            words[position] = "changed"
    rows = run_passage_dedup(spark, texts)
    assert not any(row.n_removed for row in rows[::3])
    assert sum(row.source_ids == [row.doc_id - 1] for row in rows[2::3]) >= 36


def test_deduplicated_sample_documents_share_no_fifty_word_ngram(spark, medium_dir):
    doc_id_by_ngram = {}
    rows = queries.deduplicated_passages(spark, medium_dir).collect()
    for row in rows:
        words = row.text.split()
        for start in range(len(words) - 49):
            ngram_hash = hash(tuple(words[start : start + 50]))
            assert doc_id_by_ngram.setdefault(ngram_hash, row.doc_id) == row.doc_id
    assert 0 < sum(row.n_removed > 0 for row in rows) < len(rows) / 2
