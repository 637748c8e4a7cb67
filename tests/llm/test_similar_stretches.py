"""Test similar-span verification against brute force. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest

from pricepanel.llm import compact_windows
from pricepanel.llm.compact_windows import hash_text_shingles, find_similar_spans


def brute_force_similar_spans(query, source, width, similarity):
    """Map each maximal similar query span to its Jaccard similarities with all matching source spans."""

    def list_spans(tokens):
        pairs = combinations(range(len(tokens) + 1), 2)
        return [(i, j, set(tokens[i:j])) for i, j in pairs if j - i >= width]

    scores_by_span = {}
    source_spans = list_spans(source)
    for i, j, query_set in list_spans(query):
        for k, m, source_set in source_spans:
            jaccard = len(common := query_set & source_set) / len(
                query_set | source_set
            )
            if (
                jaccard >= similarity
                and {query[i], query[j - 1], source[k], source[m - 1]} <= common
            ):
                scores_by_span.setdefault((i, j), set()).add(jaccard)
    maximal_spans = [
        (i, j)
        for i, j in scores_by_span
        if sum(k <= i and j <= m for k, m in scores_by_span) == 1
    ]
    return {span: scores_by_span[span] for span in maximal_spans}


def tokens_with_changes(n_words, changed=()):
    words = (f"new{i}" if i in changed else f"word{i}" for i in range(n_words))
    return hash_text_shingles(" ".join(words).encode(), 5)


@pytest.mark.parametrize("cells", [4, 2**18])
def test_similar_spans_match_brute_force(monkeypatch, cells):
    monkeypatch.setattr(compact_windows, "_CELLS_AT_ONCE", cells, raising=False)
    rng = random.Random(cells)
    for _ in range(400):
        alphabet = range(rng.choice([4, 10, 30, 1000]))
        query = rng.choices(alphabet, k=rng.randint(0, 20))
        source = query.copy()
        for _ in range(rng.randint(1, 4)):
            i, j = sorted(rng.choices(range(len(source) + 1), k=2))
            if rng.random() < 0.3:
                source = source[:i] + source[j:] + source[i:j]
            else:
                source[i : i + rng.randint(0, 3)] = rng.choices(
                    alphabet, k=rng.randint(0, 3)
                )
        thresholds = rng.randint(2, 8), rng.choice([0.5, 0.7, 0.8, 0.9, 1])
        token_arrays = np.array(query, np.uint64), np.array(source, np.uint64)
        actual = {
            (i, j): jaccard
            for i, j, jaccard in find_similar_spans(*token_arrays, *thresholds)
        }
        expected = brute_force_similar_spans(query, source, *thresholds)
        assert actual.keys() == expected.keys()
        assert all(actual[span] in expected[span] for span in actual)

        target_mask = np.array([rng.random() < 0.4 for _ in query], bool)
        covering_spans = [
            (i, j)
            for i, j, _ in find_similar_spans(*token_arrays, *thresholds, target_mask)
        ]
        for position in target_mask.nonzero()[0]:
            assert any(i <= position < j for i, j in covering_spans) == any(
                i <= position < j for i, j in actual
            )


@pytest.mark.parametrize("n_words, changed", [(100, [33, 66]), (70, [34, 35])])
def test_detects_near_duplicate_despite_dissimilar_suffix(n_words, changed):
    query = tokens_with_changes(200, [*changed, *range(n_words, 200, 10)])
    spans = find_similar_spans(query, tokens_with_changes(200), 46, 0.8)
    assert [(start, stop) for start, stop, _ in spans] == [(0, n_words - 4)]
