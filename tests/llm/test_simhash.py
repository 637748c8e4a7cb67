"""Test SimHash, vantage-point trees and connected components against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from pricepanel.llm import queries
from pricepanel.llm.components import connected_components
from pricepanel.llm.simhash import link_near_duplicates, fingerprint, simhash_components
from pricepanel.llm.vantage_tree import HammingMetric, VantageTree
from pricepanel.runtime.session import create_local_df
from tests.llm.corpora import make_documents_df, apply_random_edits, generate_text


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(adjacency):
    """Return the component label of each node in an adjacency matrix."""
    labels = np.arange(len(adjacency))
    while (
        next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1)
    ).sum() < labels.sum():
        labels = next_labels
    return labels.tolist()


@given(st.text("aAÉé \t\n\x0b\x1c\xa0", max_size=30))
def test_fingerprint(text):
    assert fingerprint(text.encode(), 3) == reference_fingerprint(text)


def test_multi_chunk_fingerprint_matches_reference():
    text = " ".join(f"{'w' * 150_000}{i}" for i in range(20))
    assert fingerprint(text.encode(), 3) == reference_fingerprint(text)


def test_document_components_match_reference(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(40)]
    near_duplicates = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 3))
        for _ in range(200)
    ]
    texts = [
        *originals,
        *near_duplicates,
        *[originals[0]] * 120,
        None,
        "",
        "two words",
        "TWO  words",
    ]
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    expected = reference_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    )
    assert len(set(expected)) < len(set(fingerprints))
    rows = sorted(
        simhash_components(make_documents_df(spark, texts), shard_rows=30).collect()
    )
    assert [row.fingerprint for row in rows] == fingerprints.view(np.int64).tolist()
    assert [row.component_id for row in rows] == expected


@pytest.mark.parametrize("max_distance", [3, 4])
def test_links_near_duplicates_across_shards(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(800)] + [
        rng.getrandbits(20) for _ in range(400)
    ]
    for _ in range(1500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = np.array(list(set(fingerprints)), np.uint64)
    rows = enumerate(fingerprints.view(np.int64).tolist())
    edges_df = link_near_duplicates(
        create_local_df(spark, rows, "node long, fingerprint long"), max_distance, 150
    )
    roots = dict(connected_components(edges_df).collect())
    expected = reference_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    assert [roots.get(node, node) for node in range(len(fingerprints))] == expected


def test_vantage_tree_prunes_most_comparisons():
    points = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    tree = VantageTree(points, [HammingMetric(2**32 - 1, 1)], 32)
    leaf_visits = tree.descend(points[:500], overlap=True)
    n_comparisons = sum(
        len(tree.leaves[leaf]) * len(query_indices)
        for leaf, query_indices in leaf_visits
    )
    assert n_comparisons < 0.02 * 500 * 50_000


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(2).sample(range(300), 300)
    edges_df = create_local_df(spark, zip(nodes, nodes[1:]), "node long, other long")
    assert sorted(connected_components(edges_df).collect()) == [
        (node, 0) for node in range(1, 300)
    ]


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    docs = sorted(queries.read(spark, small_dir, "documents").collect())
    fingerprints = np.array(
        [reference_fingerprint(row.text) for row in docs], np.uint64
    )
    components = reference_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    )
    assert sorted(queries.near_duplicate_documents(spark, small_dir).collect()) == [
        (row.doc_id, f"{doc_fingerprint:016x}", docs[root_index].doc_id)
        for row, doc_fingerprint, root_index in zip(docs, fingerprints, components)
    ]
