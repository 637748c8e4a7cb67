"""Test spelling variant detection against brute-force edit enumeration. All words are synthetic."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_repeat, explode, lit

from pricepanel.llm.frequency_trie import (
    FrequencyTrie,
    EncodedWords,
    find_candidate_shards,
)
from pricepanel.llm.spelling import explode_words, find_spelling_variants
from pricepanel.runtime.session import create_local_df
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_rows


def reference_tokenize(text):
    words = re.findall("[A-Za-z\xc0-\xff]+", text or "")
    return [word.encode().lower().decode() for word in words]


def reference_neighbours(words):
    vocabulary = set(words)
    letters = ["", *set("".join(words))]
    for word in words:
        edit_positions = [(i, skip) for i in range(len(word) + 1) for skip in (0, 1)]
        edits = {
            word[:i] + letter + word[i + skip :]
            for i, skip in edit_positions
            for letter in letters
        }
        yield word, (edits & vocabulary) - {word}


def reference_variants(occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= 6 and n >= 5}
    neighbours_by_word = dict(reference_neighbours(list(counts)))
    corrections = {}
    rows = []
    for word, neighbours in neighbours_by_word.items():
        best = min(
            neighbours,
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 5 * counts[word] else None
    for word, correction in corrections.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        rows.append(
            (
                word,
                correction,
                root,
                counts[word],
                len(neighbours_by_word[word]),
                counts.get(correction),
            )
        )
    return rows


def make_occurrences_df(spark, counts):
    counts_df = create_local_df(spark, counts.items(), "word string, n int")
    return counts_df.select(explode(array_repeat("word", "n")).alias("word"))


# "a", "q" and "á" share a letter group, and the long runs make the letter counts overflow.
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(["a", "q", "b", "á", "😀", "aaaaaaa"]), max_size=3).map(
        "".join
    ),
    st.sets(st.text("aqbcá😀", min_size=1, max_size=4), min_size=1, max_size=60),
)
def test_trie_finds_each_neighbour_pair_once(stem, affixes):
    texts = sorted(
        {*(stem + affix for affix in affixes), *(affix + stem for affix in affixes)}
    )
    words = EncodedWords(pa.array(texts))
    rows, trie_keys = words.homes()
    trie = FrequencyTrie(EncodedWords(pa.array(texts).take(rows)), trie_keys)
    pairs = [
        pair
        for query_indices, match_indices in trie.search(words)
        for pair in zip(query_indices, rows[match_indices])
    ]
    expected = [
        [word, neighbour]
        for word, neighbours in reference_neighbours(texts)
        for neighbour in neighbours
        if word < neighbour
    ]
    assert sorted(sorted([texts[i], texts[j]]) for i, j in pairs) == sorted(expected)


@pytest.mark.parametrize("shard_words", [40, 100_000])
def test_variants_match_brute_force_regardless_of_shard_size(spark, shard_words):
    rng = random.Random(1)
    words = ["".join(rng.choices("abqé", k=rng.randint(5, 7))) for _ in range(1500)]
    words += map("".join, permutations("abcdeq"))
    counts = {word: rng.choice([4, 5, 5, 24, 25, 25, 130]) for word in words}
    variants_df = find_spelling_variants(
        make_occurrences_df(spark, counts), shard_words=shard_words
    )
    assert_same_rows(collect_tuples(variants_df), reference_variants(counts))


def test_anagrams_are_sharded_with_low_skew_and_fan_out():
    words = EncodedWords(pa.array(map("".join, permutations("abcdefgh"))))
    trie_keys = np.sort(words.homes()[1])
    rows, shards = find_candidate_shards(
        words, trie_keys[len(trie_keys) // 50 :: len(trie_keys) // 50]
    )
    # One shard per half of the word, plus the first and last shards, which cover all other leaves.
    assert np.bincount(rows).max() <= 4
    assert np.bincount(shards)[1:-1].max() < len(words.vectors) / 10


def test_resolves_correction_chains_to_root_and_compares_long_words_in_full(spark):
    chain = {"b" * step + "a" * (6 - step): 2**step for step in range(7)}
    edge_cases = {
        "x" * 30_000: 2,
        "x" * 29_999 + "y": 1,
        "z" + "x" * 29_998 + "z": 1,
        None: 9,
        "": 9,
    }
    variants_df = find_spelling_variants(
        make_occurrences_df(spark, chain | edge_cases), min_count=1, min_ratio=2
    )
    root_counts = Counter(row.root for row in variants_df.collect())
    assert root_counts == {"bbbbbb": 7, "x" * 30_000: 2, "z" + "x" * 29_998 + "z": 1}


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "ÉCOLES Écoles, écoles×2 straße's " * 5, None, None),
    ]
    conflicting_columns = dict.fromkeys(
        ["word", "n", "form", "root", "shard"], lit("mine")
    )
    docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )
    expected = reference_variants(
        [word for _, text, *_ in rows for word in reference_tokenize(text)]
    )
    assert_same_rows(
        collect_tuples(find_spelling_variants(explode_words(docs))), expected
    )
    assert find_spelling_variants(explode_words(docs.filter("false"))).collect() == []
