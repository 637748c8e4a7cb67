"""Test the secret scanner. All keys and passwords here are fake."""

import base64
import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit
from pytest import approx

from pricepanel.llm import char_network, queries
from pricepanel.llm.char_network import CharNetwork, sigmoid
from pricepanel.llm.secret_candidates import find_candidates
from pricepanel.llm.secret_labels import label_findings_by_rules, add_synthetic_findings
from pricepanel.llm.secret_scan import SecretScanner, calibrate, select_operating_point
from pricepanel.runtime.session import create_local_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

FINDINGS_SCHEMA = "before string, value string, after string, label int"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = [
    (
        "assign",
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
SNIPPETS = [
    (b"key: ", b"x9Qz", b"\n"),
    (b"", b"a" * 12, b""),
    ("é ".encode(), b"7", b" and so"),
]


def plain_matches(text, whole=False):
    matches = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda match: match[1])


def reference_score(network, snippet):
    symbols = [
        129 * part_index + min(byte, 128)
        for part_index, part in enumerate(snippet)
        for byte in part
    ]
    vectors = network.embeddings[[-1, -1, *symbols, -1, -1]]
    windows = np.array([vectors[i : i + 5].ravel() for i in range(len(symbols))])
    activations = (windows @ network.filters + network.filter_bias).clip(0)
    value_activations = activations[len(snippet[0]) :][: len(snippet[1])]
    pooled = np.concatenate([activations.max(axis=0), value_activations.mean(axis=0)])
    hidden = (pooled @ network.hidden + network.hidden_bias).clip(0)
    return hidden @ network.output + network.output_bias[0]


def scan_texts(spark, scanner, texts):
    return [
        row.secrets
        for row in sorted(scanner.scan(make_documents_df(spark, texts)).collect())
    ]


@pytest.fixture(scope="module")
def scanner(spark, medium_dir):
    docs = queries.read(spark, medium_dir, "documents")
    return SecretScanner.fit(add_synthetic_findings(label_findings_by_rules(docs)))


@pytest.fixture
def network():
    weights = CharNetwork.initial(np.random.default_rng(0))
    return CharNetwork(*(array.astype(float) for array in weights))


@pytest.mark.parametrize("positions", [2, 7, 1000])
def test_log_odds_match_reference_convolution(network, monkeypatch, positions):
    monkeypatch.setattr(char_network, "_POSITIONS_AT_ONCE", positions)
    assert network.log_odds(SNIPPETS) == approx(
        [reference_score(network, snippet) for snippet in SNIPPETS]
    )


def test_gradients_match_finite_differences(network):
    labels = np.array([1, 0, 1])
    rng = np.random.default_rng(1)

    def compute_loss(name, delta):
        logits = network._replace(**{name: getattr(network, name) + delta}).log_odds(
            SNIPPETS
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(SNIPPETS, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == approx(
            2 * np.sum(gradient * step), rel=1e-3
        )


def test_candidates_are_whole_tokens_excluding_plain_words():
    texts = [
        b"Ordinary SENTENCES end.here1 short1.",
        b"",
        b"k=aGVsbG8x== camelCase",
        b"ab" * 8,
    ]
    candidates = [texts[row][start:stop] for row, start, stop in find_candidates(texts)]
    assert candidates == [b"end.here1", b"aGVsbG8x==", b"camelCase", b"ab" * 8]


def test_url_password_is_a_separate_candidate():
    texts = [
        b"ftp://bob:abc@files.example.org",
        b"redis://:p&ss:(1)@db",
        b"http://host:80/a@b",
    ]
    candidates = [texts[row][start:stop] for row, start, stop in find_candidates(texts)]
    assert candidates == [b"abc", b"files.example.org", b"p&ss:(1)"]


def test_calibration_recovers_true_odds_and_threshold_meets_target_recall():
    logits = np.linspace(-8, 8, 161)
    positive_counts = 1e5 * sigmoid(0.5 * logits - 1)
    assert calibrate(logits, 1e5 - positive_counts, positive_counts) == approx(
        [0.5, -1], abs=1e-3
    )
    threshold, recall, _ = select_operating_point(
        logits, 1e5 - positive_counts, positive_counts, 0.95, logits > 6
    )
    assert (
        positive_counts[logits > threshold].sum() / positive_counts.sum()
        < 0.95
        <= recall
    )
    assert select_operating_point(
        logits, 1e5 - positive_counts, positive_counts, 0.1, logits > 1.95
    )[0] == approx(2)


def test_reports_all_rule_matches(spark, scanner):
    rng = random.Random(2)
    phrases = [
        *"PassWord passwd ſecret toKen token API_KEY apikey = : \" ' é 😀 abc Z-9.".split(),
        *[
            " ",
            "\n",
            "secret=",
            "AKIA",
            "A1B2C3D4",
            "0123456789ab",
            "0123456789abcdef01234567",
        ],
    ]
    texts = ["".join(rng.choices(phrases, k=40)) for _ in range(800)]
    results = scan_texts(spark, scanner, texts)
    expected = list(map(plain_matches, texts))
    assert [
        [finding[:3] for finding in findings if finding.kind != "model"]
        for findings in results
    ] == expected
    assert {kind for matches in expected for kind, _, _ in matches} == {
        "assign",
        "access",
        "hex",
    }


def test_model_detects_keys_missed_by_rules_and_ignores_benign_tokens(spark, scanner):
    rng = random.Random(3)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(18, 90))).decode()
        for _ in range(100)
    ]
    alphabet = string.ascii_letters + string.digits
    keys += ["tok_" + "".join(rng.choices(alphabet, k=30)) for _ in keys]
    texts = [
        f"{generate_text(rng, 9, 'bb')} {key} {generate_text(rng, 9)}" for key in keys
    ]
    results = scan_texts(spark, scanner, texts)
    values_by_text = [
        [text[finding.start : finding.stop] for finding in findings]
        for text, findings in zip(texts, results)
    ]
    assert sum(
        values == [key] for values, key in zip(values_by_text, keys)
    ) >= 0.97 * len(keys)
    benign_text = (
        "See /usr/local/share/doc or getElementById, version 10.2.13-beta of 2024-05-17, and write "
        "to someone42@example.org at 192.168.10.14 about internationalization or MAX_RETRY_COUNT."
    )
    assert scan_texts(
        spark, scanner, [benign_text, generate_text(rng, 3000, "bb")]
    ) == [[], []]
    assert scanner.recall.min() >= 0.99 and scanner.precision.min() >= 0.97


def test_detects_human_chosen_passwords_from_context(spark, scanner):
    rng = random.Random(6)
    stems = (
        "Summer dragon Monkey sunshine Liverpool tr0ub4dor BlueHorse welcome".split()
    )
    passwords = [
        f"{stem}{number}" for stem in stems for number in (77, 123, 1987, 2024)
    ]

    def compute_detection_rate(*templates):
        cases = [
            (template, password) for template in templates for password in passwords
        ]
        texts = [
            f"{generate_text(rng, 6)} {template % password} {generate_text(rng, 6)}"
            for template, password in cases
        ]
        results = scan_texts(spark, scanner, texts)
        values_by_text = [
            [text[finding.start : finding.stop] for finding in findings]
            for text, findings in zip(texts, results)
        ]
        return np.mean(
            [
                values == [password]
                for values, (_, password) in zip(values_by_text, cases)
            ]
        )

    assert (
        compute_detection_rate(
            "my password is %s", "SMTP_PASS=%s", "login --password %s"
        )
        >= 0.9
    )
    assert (
        compute_detection_rate(
            "sftp://deployer:%s@files.example.org/in", "smtp://me:%s@mail:25"
        )
        >= 0.9
    )
    assert compute_detection_rate("follow %s", "the album %s", "SMTP_USER=%s") <= 0.05
    placeholder_urls = [
        f"postgres://app:{placeholder}@db.example.org"
        for placeholder in ("${DB_PASS}", "<password>")
    ]
    assert scan_texts(spark, scanner, placeholder_urls) == [[], []]


def test_learns_context_from_labelled_findings(spark):
    rng = random.Random(4)
    prefixes = ["order no. ", "door code "]
    rows = [
        (prefixes[n % 2], str(rng.randrange(10**9, 10**10)), None, n % 2)
        for n in range(400)
    ]
    rows += [*rows[:5], (None, None, None, 1), ("", "", "", 0), ("a", "b", "c", None)]
    findings_df = create_local_df(spark, rows, FINDINGS_SCHEMA)
    trained_scanner = SecretScanner.fit(findings_df, steps=100)
    ((secret,),) = scan_texts(spark, trained_scanner, ["door code 1234567890"])
    assert secret[:3] == ("model", 10, 20) and secret.score > 0.9
    assert scan_texts(spark, trained_scanner, ["order no. 1234567890"]) == [[]]
    with pytest.raises(ValueError, match="too few findings"):
        SecretScanner.fit(findings_df.filter("label = 1"))


def test_redacts_secrets_after_save_and_load(spark, scanner, tmp_path):
    scanner.save(spark, str(tmp_path))
    texts = [
        f"é token={'ab12' * 8}, or q8ZrT2mXv91LpKd0WnB7sYh3 ñ",
        "f" * 24,
        "plain",
        "",
        None,
    ]
    redacted_df = SecretScanner.load(spark, str(tmp_path)).redact(
        make_documents_df(spark, texts), "#"
    )
    expected = ["é token=#, or # ñ", "#", *texts[2:]]
    assert [row.text for row in sorted(redacted_df.collect())] == expected


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, scanner):
    blob = base64.b64encode(random.Random(5).randbytes(90_000)).decode()
    rows = [*make_edge_case_rows(), (20, f"{'é ' * 600_000}{blob}", None, None)]
    conflicting_columns = dict.fromkeys(
        ["secrets", "row", "value", "label"], lit("mine")
    )
    docs = create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        conflicting_columns
    )
    results = scanner.scan(docs).drop("text").collect()
    assert Counter(row.doc_id for row in results) == Counter(row[0] for row in rows)
    spans = [(row.doc_id, *finding[1:3]) for row in results for finding in row.secrets]
    assert spans == [(20, 1_200_000, 1_320_000)] and {row.value for row in results} == {
        "mine"
    }
    empty_df = docs.filter("false")
    synthetic_only_scanner = SecretScanner.fit(
        add_synthetic_findings(label_findings_by_rules(empty_df)), steps=5
    )
    assert synthetic_only_scanner.scan(empty_df).collect() == []


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    docs = sorted(queries.read(spark, small_dir, "documents").collect())
    rows = sorted(queries.document_secrets(spark, small_dir).collect())
    for doc, row in zip(docs, rows, strict=True):
        matches = plain_matches(doc.text, whole=True)
        expected_spans = ",".join("{}:{}:{}".format(*match) for match in matches)
        counts = [
            sum(match[0] == kind for match in matches) for kind, *_ in REFERENCE_RULES
        ]
        assert row[:5] == (
            doc.doc_id,
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(span for span in row.spans.split(",") if "model" not in span)
            == expected_spans
        )
        assert len(row.scores) >= len(matches) and all(
            0.5 < score <= 1 for score in row.scores
        )
    assert sum("model" in row.spans for row in rows) <= len(rows) / 100


def test_query_reports_full_match_spans_as_code_point_offsets(spark, tmp_path):
    expected = {
        f"é😀 Token = '{'ab12' * 6}'": ((1, 0, 1), "assign:3:36,hex:12:36"),
        f"secret=short API_KEY:AKIA{'A1' * 8}": (
            (1, 1, 0),
            "assign:13:41,access:21:41",
        ),
        f"{'f' * 23}apikey=hunter2": ((1, 0, 1), "hex:0:24,assign:23:37"),
        None: ((0, 0, 0), ""),
    }
    make_documents_df(spark, list(expected)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.document_secrets(spark, str(tmp_path)).collect())
    for row, (counts, expected_spans) in zip(rows, expected.values(), strict=True):
        assert row[1:5] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(span for span in row.spans.split(",") if "model" not in span)
            == expected_spans
        )
