"""Tests for token alignment against running both tokenizers on whole texts. Texts are synthetic."""

import hashlib
import json
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import lit

from pricepanel.llm import alignment, queries
from pricepanel.llm.alignment import align_tokenizers
from pricepanel.llm.tokenizer_pair import TokenizerFiles, TokenizerPair
from pricepanel.runtime.session import create_local_df
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_documents_df, make_edge_case_rows

TOKENIZER_FILES = TokenizerFiles.read()
A = tokenizers.Tokenizer.from_buffer(TOKENIZER_FILES.a)
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_proto=TOKENIZER_FILES.b)

PHRASES = [
    *" \n\t\r.,;!'\"-(){}0éß日😀\0\xa0\x85\x1c ́ﬁ",
    *[
        "  ",
        "the",
        "Token",
        "'s",
        "'ll",
        "123",
        "<s>",
        "<unk>",
        "<|endoftext|>",
        "<0x41>",
        "....",
    ],
]


def plain_groups(text):
    """Return the reference alignment groups of a text, each a pair of (A ids, B ids)."""
    if not text:
        return []
    a_encoding = A.encode(" " + text, add_special_tokens=False)
    b_ids = B.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if B.is_byte(i)
            else piece.replace("▁", " ").encode()
        )
        for i, piece in zip(b_ids, B.id_to_piece(b_ids))
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    a_ends = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
    b_ends = dict(zip(accumulate(map(len, pieces)), b_ids))
    groups = [([], [])]
    for end in sorted(a_ends.keys() | b_ends.keys()):
        for token_ids, ends in zip(groups[-1], (a_ends, b_ends)):
            if end in ends:
                token_ids.append(ends[end])
        if end in a_ends and end in b_ends:
            groups.append(([], []))
    return groups[:-1]


def reference_metrics(rows):
    doc_groups = [(doc_id, plain_groups(text)) for doc_id, text, *_ in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in doc_groups for a, b in groups)
    max_counts = Counter()
    for (_, b), count in link_counts.items():
        max_counts[b] = max(max_counts[b], count)
    metrics = []
    for doc_id, groups in doc_groups:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        n_best = sum(link_counts[link] == max_counts[link[1]] for link in links)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        total = sum(link_counts[link] for link in links)
        metrics.append(
            (doc_id, *token_counts, len(groups), len(links), n_best, total, digest)
        )
    return metrics


@pytest.mark.parametrize("block_bytes", [64, 2**20])
def test_edge_case_texts_match_whole_text_alignment(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    texts = ["".join(rng.choices(PHRASES, k=rng.randint(1, 40))) for _ in range(600)]
    texts += [
        *texts[:20] * 3,
        " ",
        "a long start, and then the sign ▁ for a space",
        "",
        None,
    ]
    aligned = align_tokenizers(make_documents_df(spark, texts), keep_groups=True)
    assert_same_rows(
        collect_tuples(aligned.measures()), reference_metrics(list(enumerate(texts)))
    )
    groups = [
        list(map(tuple, row.groups)) for row in sorted(aligned.groups().collect())
    ]
    assert groups == list(map(plain_groups, texts))


def test_token_map_counts_duplicates_and_all_tied_pairs_are_best(spark):
    texts = ["12", "42", "13", "43", "43"]
    aligned = align_tokenizers(make_documents_df(spark, texts))
    best_pairs = {
        (row.a_token, row.b_token) for row in aligned.pairs.filter("best").collect()
    }
    assert best_pairs == {(b" 12", b"2"), (b" 42", b"2"), (b" 43", b"3")}
    token_map = {
        row.b_token: (row.a_token, row.share) for row in aligned.token_map().collect()
    }
    assert token_map == {b"2": (b" 12", 0.5), b"3": (b" 43", 2 / 3)}
    with pytest.raises(ValueError, match="keep_groups"):
        aligned.groups()


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark):
    colliding_columns = dict.fromkeys(
        ["digest", "copies", "links", "n_a", "count"], lit("mine")
    )
    docs = create_local_df(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA).withColumns(
        colliding_columns
    )
    assert_same_rows(
        collect_tuples(align_tokenizers(docs).measures()),
        reference_metrics(make_edge_case_rows()),
    )
    assert align_tokenizers(docs.filter("false")).measures().collect() == []
    unaligned_df = align_tokenizers(make_documents_df(spark, ["▁", None])).measures()
    assert sorted(unaligned_df.collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (0, 1)
    ]


def test_rejects_tokenizer_that_normalizes_text():
    lowercase_config = json.loads(TOKENIZER_FILES.a) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(TOKENIZER_FILES._replace(a=json.dumps(lowercase_config).encode()))


def test_token_alignment_query_matches_reference(spark, small_dir):
    expected = reference_metrics(queries.read(spark, small_dir, "documents").collect())
    assert_same_rows(
        collect_tuples(queries.token_alignment(spark, small_dir)), expected
    )
