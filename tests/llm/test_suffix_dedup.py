"""Tests for induced suffix sorting and exact substring deduplication against brute force."""

import hashlib
import os
import random
import subprocess
import sys
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricepanel.llm import queries, suffix_dedup
from pricepanel.llm.arrays import Minimizers
from pricepanel.llm.external import Storage, SuffixQueue
from pricepanel.llm.induced_sorting import sort_suffixes
from pricepanel.llm.suffix_dedup import remove_repeats, strip_repeated_text
from tests.llm.corpora import make_documents_df, apply_random_edits, generate_text

PHRASES = [b"\0", b"a", b"b", b"\xff", b"aaaaa", b"bbbbbbb", b"ab" * 6]
MEMORY_LIMITED_SORT_SCRIPT = """
import re, resource, sys
import numpy as np
from pricepanel.llm.external import Storage
from pricepanel.llm.induced_sorting import sort_suffixes

folder, allowed = sys.argv[1], int(sys.argv[2])
in_use = 1024 * int(re.search(r"VmData:\\s+(\\d+)", open("/proc/self/status").read())[1])
resource.setrlimit(resource.RLIMIT_DATA, (in_use + allowed,) * 2)
suffixes, _ = sort_suffixes(np.memmap(f"{folder}/shard", mode="r"), Storage(folder, 1024, 2048))
print(*suffixes[:: len(suffixes) // 64])
"""


def reference_removal_masks(texts, width, keep_first=False):
    """Yield each text's bytes and a mask of the bytes covered by a duplicate substring."""
    texts, seen = [(text or "").encode() for text in texts], set()
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for text in texts:
        removal_mask = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if counts[window := text[i : i + width]] > 1:
                removal_mask[i : i + width] |= window in seen or not keep_first
                seen.add(window)
        yield np.frombuffer(text, np.uint8), removal_mask


@settings(deadline=None)
@given(
    unit=st.lists(st.sampled_from(PHRASES), max_size=25).map(b"".join),
    repeats=st.integers(1, 4),
    block_items=st.sampled_from([1, 5, 40, 1000]),
)
def test_suffix_and_lcp_arrays_match_brute_force(
    tmp_path_factory, unit, repeats, block_items
):
    data = unit * repeats
    storage = Storage(str(tmp_path_factory.getbasetemp()), 8, block_items)
    suffix_array, lcp_array = sort_suffixes(np.frombuffer(data, np.uint8), storage)
    sorted_suffixes = sorted(data[i:] for i in range(len(data)))
    assert [data[i:] for i in suffix_array] == sorted_suffixes
    adjacent_pairs = zip([b"", *sorted_suffixes], sorted_suffixes)
    assert lcp_array.tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


def test_in_memory_sort_matches_external_sort_with_few_queue_pushes(monkeypatch):
    rng = random.Random(0)
    original_push = SuffixQueue.push
    push_calls = []
    article = generate_text(rng, 3000)
    data = np.frombuffer(
        "".join(apply_random_edits(rng, article, 30) for _ in range(4)).encode(),
        np.uint8,
    )
    expected = sort_suffixes(data, Storage(memory_items=0))
    monkeypatch.setattr(
        SuffixQueue, "push", lambda *args: push_calls.append(original_push(*args))
    )
    assert np.array_equal(sort_suffixes(data, Storage()), expected)
    assert len(push_calls) < 500


def test_external_sort_peak_memory_is_below_shard_size(tmp_path):
    data = generate_text(random.Random(0), 60_000).encode() * 3
    storage = Storage(str(tmp_path), memory_items=2048, block_items=4096)
    tracemalloc.start()
    suffix_array, lcp_array = sort_suffixes(np.frombuffer(data, np.uint8), storage)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(data)
    assert (np.sort(suffix_array) == np.arange(len(data))).all()
    for rank in range(1, len(data), 1499):
        (low, high), lcp = suffix_array[rank - 1 : rank + 1], lcp_array[rank]
        assert data[low : low + lcp] == data[high : high + lcp]
        assert data[low + lcp : low + lcp + 1] < data[high + lcp : high + lcp + 1]


@pytest.mark.skipif(
    sys.platform != "linux", reason="the limit on the data segment is Linux's"
)
def test_sorts_shard_three_times_the_memory_limit(tmp_path):
    data = (generate_text(random.Random(0), 300_000).encode() * 3)[: 6 * 2**20]
    (tmp_path / "shard").write_bytes(data)
    command = [
        sys.executable,
        "-c",
        MEMORY_LIMITED_SORT_SCRIPT,
        str(tmp_path),
        str(len(data) // 3),
    ]
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[2], timeout=300
    )
    offsets = list(map(int, stdout.split()))
    assert len(offsets) == 64 and all(
        data[i:] < data[j:] for i, j in zip(offsets, offsets[1:])
    )


@pytest.mark.parametrize(
    ("width", "shard_bytes", "keep_first"),
    [
        (48, 2**20, False),
        (48, 200, False),
        (3, 2000, False),
        (48, 2**20, True),
        (48, 200, True),
    ],
)
def test_remove_repeats_matches_brute_force(
    spark, tmp_path, width, shard_bytes, keep_first
):
    rng = random.Random(width)
    boilerplate = generate_text(rng, 6)
    article = generate_text(rng, 200, "cc")
    texts = [
        f"{generate_text(rng, 4)} {boilerplate} {generate_text(rng, 4)}"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, article, 12) for _ in range(3)]
    texts += [
        "x" * width,
        "y" * (width + 1),
        "z" * (width - 1),
        "z" * (width - 1),
        "ab" * 90,
        None,
    ]
    options = dict(shard_bytes=shard_bytes, storage=Storage(str(tmp_path), 256, 128))
    result_df = remove_repeats(
        make_documents_df(spark, texts), width, keep_first=keep_first, **options
    )
    rows = sorted(result_df.collect())
    for row, (data, removal_mask) in zip(
        rows, reference_removal_masks(texts, width, keep_first), strict=True
    ):
        boundaries = np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
        assert [offset for span in row.spans for offset in span] == boundaries.tolist()
        assert (row.n_removed, row.kept) == (
            removal_mask.sum(),
            data[~removal_mask].tobytes(),
        )


@pytest.mark.parametrize("max_size", [3000, 2**18])
def test_identical_windows_select_same_minimizer_at_any_offset(max_size):
    data = np.frombuffer(generate_text(random.Random(1), 900).encode()[:3000], np.uint8)
    minimizers = Minimizers(48, 15, max_size)
    positions = minimizers.of(data).astype(int)
    assert (minimizers.of(data[77:]) + 77).tolist() == positions[77:].tolist()
    assert set(positions - np.arange(len(data) - 47)) == set(range(34))
    assert len(set(positions)) < len(data) / 14


def test_segments_whose_left_and_right_contexts_match_different_segments_skip_sorting(
    monkeypatch,
):
    rng = random.Random(2)
    original_search = suffix_dedup.repeated_windows
    sorted_sizes = []

    def search_spy(data, *args):
        sorted_sizes.append(len(data))
        return original_search(data, *args)

    contexts = [rng.randbytes(80) for _ in range(12)]
    texts = [left + b"-" * 62 + right for left in contexts for right in contexts]
    texts.append(b"<" + texts[0][1:])
    common_fields = dict(digest=0, base=0, anchor=7, lead=80, size=222, open=True)
    rows = [
        dict(common_fields, owner=owner, text=text) for owner, text in enumerate(texts)
    ]
    monkeypatch.setattr(suffix_dedup, "repeated_windows", search_spy)
    shard = [pa.RecordBatch.from_pylist(rows)]
    (result_batch,) = suffix_dedup._search_shard(200, 62, True, Storage(), shard)
    assert result_batch.to_pylist() == [dict(owner=144, digest=0, start=1, stop=222)]
    assert sorted_sizes == [2 * (79 + 8 + 80)]


def test_partially_matched_multibyte_character_is_fully_removed(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, and "€" and "₤" share their first two.
    docs_df = make_documents_df(
        spark, ["aé shared words €b", "cĩ shared words ₤d", "é€"]
    )
    assert [row.text for row in sorted(strip_repeated_text(docs_df, 8).collect())] == [
        "ab",
        "cd",
        "é€",
    ]


def test_duplicates_meeting_min_words_are_removed_below_byte_threshold(spark):
    rng = random.Random(3)

    def generate_short_words(count):
        return " ".join(f"{rng.getrandbits(16):04x}" for _ in range(count))

    passages = {
        count: generate_short_words(count) for count in (45, 49, *range(50, 61))
    }
    texts = [
        f"{delimiter}{passage}{delimiter}"
        for passage in passages.values()
        for delimiter in "<>"
    ]
    docs_df = make_documents_df(spark, texts)
    deduped_rows = sorted(
        strip_repeated_text(docs_df, 400, min_words=50, keep_first=True).collect()
    )
    assert [row.text for row in deduped_rows[::2]] == texts[::2]
    assert [row.text for row in deduped_rows[1::2]] == [
        texts[1],
        texts[3],
        *[">>"] * 11,
    ]


def test_repeated_bytes_query_matches_brute_force_on_sample_documents(spark, small_dir):
    texts = [
        row.text
        for row in sorted(queries.read(spark, small_dir, "documents").collect())
    ]
    rows = sorted(queries.repeated_bytes(spark, small_dir).collect())
    for row, (data, removal_mask) in zip(
        rows, reference_removal_masks(texts, 400), strict=True
    ):
        n_spans = (
            np.count_nonzero(np.diff(removal_mask, prepend=False, append=False)) // 2
        )
        digest = hashlib.sha256(data[~removal_mask]).hexdigest()
        assert row[1:5] == (len(data), removal_mask.sum(), n_spans, digest)
    for row, (data, removal_mask) in zip(rows, reference_removal_masks(texts, 200)):
        boundaries = np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
        for start, stop in boundaries.reshape(-1, 2):
            removal_mask[start:stop] = (
                stop - start >= 400 or len(bytes(data[start:stop]).split()) >= 50
            )
        assert row[5:] == (
            removal_mask.sum(),
            bytes(data[~removal_mask]).decode(errors="ignore"),
        )
