"""Detect keys and passwords in texts using fixed rules and a network that scores every candidate.

The network is trained on a size-limited sample of labelled findings. Calibration and threshold
selection then use *all* held-out findings. Executors aggregate these by logit, so only a histogram
is collected to the driver. A scan reads each text once and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from pricepanel.llm.arrays import lengths_to_offsets
from pricepanel.llm.char_network import CharNetwork, Snippet, sigmoid, train_network
from pricepanel.llm.documents import wrap_rows_with_key, text_bytes, unwrap_rows
from pricepanel.llm.model_files import load_arrays, save_arrays
from pricepanel.llm.secret_candidates import (
    BYTES_AFTER,
    BYTES_BEFORE,
    find_candidates,
    find_rule_matches,
    extract_snippet,
)
from pricepanel.llm.shards import Batches, chunk_by_size
from pricepanel.llm.shipping import ship_library
from pricepanel.runtime.workspace import ScratchTable

NETWORK_KIND = "model"

# Values of at least this length use a separate threshold because they are easier to classify.
LONG_VALUE_LENGTH = 20

_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "stop": pa.int64(),
            "score": pa.float64(),
        }
        | {"match_start": pa.int64()}
    )
)
_SNIPPET_COLUMNS = ("before", "value", "after")
_RATING_STEP, _MAX_STEPS = 1 / 16, 1024
_BYTES_PER_CHUNK = 2**20


@dataclass(frozen=True)
class SecretScanner:
    """A trained network with a linear calibration of its logits. Short and long values each have
    a logit threshold, with its ``recall`` and ``precision`` on the held-out findings.
    """

    network: CharNetwork
    calibration: np.ndarray
    thresholds: np.ndarray
    recall: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        *,
        min_recall: float = 0.99,
        min_score: float = 0.9,
        sample_rows: int = 20_000,
        sample_bytes: int = 2**24,
        steps: int = 800,
        seed: int = 0,
    ) -> "SecretScanner":
        """Train on findings with ``before``, ``value``, ``after`` and a ``label`` of 0 or 1.

        A quarter of the distinct values is held out. The network trains on at most ``sample_rows``
        of the remaining findings, each no larger than an equal share of ``sample_bytes``.
        Candidates are reported when their calibrated probability reaches ``min_score``. This
        threshold is lowered if needed to achieve ``min_recall`` on the held-out secrets.

        Findings without a value or label are ignored, null contexts are treated as empty, and
        duplicates are dropped. Raises ``ValueError`` unless the training and held-out sets each
        contain both labels.
        """
        if not (0 < min_recall <= 1 and 0 < min_score < 1):
            raise ValueError("min_recall and min_score must lie between 0 and 1")
        spark = findings.sparkSession
        ship_library(spark)
        with ScratchTable(_filter_valid_findings(findings), spark) as valid_findings:
            is_held_out = pmod(xxhash64("value", lit(seed)), lit(4)) == 0
            sample = _stratified_sample(
                valid_findings.where(~is_held_out), sample_rows, sample_bytes, seed
            )
            labels = sample["label"].to_numpy()
            _require_both_labels(np.bincount(labels, minlength=2))
            network = train_network(
                _to_snippets(sample), labels, steps=steps, seed=seed
            )
            counts = _compute_score_histogram(
                network, valid_findings.where(is_held_out)
            )
        _require_both_labels(counts.sum(axis=(0, 2)))
        logits = np.arange(-_MAX_STEPS, _MAX_STEPS + 1) * _RATING_STEP
        slope, intercept = calibration = calibrate(
            logits + _RATING_STEP / 2, *counts.sum(axis=0)
        )
        meets_min_score = sigmoid(slope * logits + intercept) >= min_score
        operating_points = [
            select_operating_point(logits, *histogram, min_recall, meets_min_score)
            for histogram in counts
        ]
        return cls(network, calibration, *np.transpose(operating_points))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scanner as the latest version in ``folder``."""
        arrays = dict(vars(self))
        save_arrays(spark, folder, "secrets", arrays.pop("network")._asdict() | arrays)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SecretScanner":
        """Load the latest scanner saved in ``folder``."""
        arrays, _ = load_arrays(spark, folder, "secrets")
        return cls(
            CharNetwork(*(arrays.pop(name) for name in CharNetwork._fields)), **arrays
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add a ``secrets`` array with each secret's ``kind``, ``start``, ``stop`` and ``score``.

        Offsets are in code points. Every rule match is included. For an assignment, ``start`` is
        the offset of the value and ``match_start`` is the offset of the preceding name; for other
        kinds the two are equal. The network adds candidates of kind ``model`` that are not fully
        covered by rule-matched values, and gives every secret a calibrated score. Secrets are
        sorted by ``start``, with ties broken by rule order and network detections last.

        Null and empty texts have no secrets, and long texts are not truncated. Rows are scanned
        independently, regardless of their ids. An existing ``secrets`` column is overwritten, and
        empty input returns no rows.
        """
        rows = wrap_rows_with_key(docs, self._secrets(docs).alias("secrets"))
        return unwrap_rows(rows, secrets=col("secrets"))

    def redact(self, docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each contiguous span of text detected by :meth:`scan` with ``mask``."""
        ship_library(docs.sparkSession)

        @arrow_udf("string")
        def redact_secrets(texts: pa.Array) -> pa.Array:
            results = self._each_text(texts)
            return pa.array(
                [_mask_secrets(*result, mask.encode()) for result in results],
                pa.string(),
            )

        redacted = when(col("text").isNotNull(), redact_secrets(text_bytes()))
        return docs.withColumn("text", redacted)

    def _secrets(self, docs: DataFrame) -> Column:
        ship_library(docs.sparkSession)

        @arrow_udf(from_arrow_type(_SECRETS_TYPE))
        def find_secrets(texts: pa.Array) -> pa.Array:
            return pa.array(
                [_to_code_point_offsets(*result) for result in self._each_text(texts)],
                _SECRETS_TYPE,
            )

        return find_secrets(text_bytes())

    def _each_text(self, texts: pa.Array) -> Iterator[tuple[bytes, list[tuple]]]:
        for chunk in chunk_by_size((text.as_py() for text in texts), _BYTES_PER_CHUNK):
            yield from zip(chunk, self._find(chunk))

    def _find(self, texts: Sequence[bytes]) -> list[list[tuple]]:
        """Return each text's secrets as ``(kind, start, stop, score, match_start)``.

        Offsets are in bytes, and secrets are sorted by ``start``.
        """
        offsets = lengths_to_offsets([len(text) for text in texts])
        rule_masks = np.split(np.zeros(offsets[-1], bool), offsets[1:-1])
        spans = [
            (row, *match)
            for row, text in enumerate(texts)
            for match in find_rule_matches(text)
        ]
        for row, _, start, stop, _ in spans:
            rule_masks[row][start:stop] = True
        spans += [
            (row, NETWORK_KIND, start, stop, start)
            for row, start, stop in find_candidates(texts)
        ]
        logits = self.network.log_odds(
            [extract_snippet(texts[row], *span) for row, _, *span, _ in spans]
        )
        scores = sigmoid(np.polyval(self.calibration, logits)).round(4).tolist()

        secrets_by_text = [[] for _ in texts]
        for (row, kind, start, stop, match_start), logit, score in zip(
            spans, logits, scores
        ):
            meets_threshold = (
                logit >= self.thresholds[int(stop - start >= LONG_VALUE_LENGTH)]
            )
            if kind != NETWORK_KIND or (
                meets_threshold and not rule_masks[row][start:stop].all()
            ):
                secrets_by_text[row].append((kind, start, stop, score, match_start))
        return [
            sorted(secrets, key=lambda secret: secret[1]) for secrets in secrets_by_text
        ]


def calibrate(
    logits: np.ndarray, negative_counts: np.ndarray, positive_counts: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that calibrate the logits, given label counts at each logit.

    Uses Platt scaling (1999), whose label smoothing keeps the coefficients finite when the
    classes are perfectly separable.
    """
    n_negative = negative_counts.sum()
    n_positive = positive_counts.sum()
    totals = negative_counts + positive_counts
    targets = positive_counts * (n_positive + 1) / (
        n_positive + 2
    ) + negative_counts / (n_negative + 2)
    design, coefficients = np.stack([logits, np.ones_like(logits)]), np.zeros(2)

    def loss(params: np.ndarray) -> float:
        return totals @ np.logaddexp(0, params @ design) - targets @ (params @ design)

    for _ in range(100):
        probabilities = sigmoid(coefficients @ design)
        hessian = design * (
            totals * probabilities * (1 - probabilities)
        ) @ design.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design @ (targets - totals * probabilities))
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(8)), key=loss
        )
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def select_operating_point(
    logits: np.ndarray,
    negative_counts: np.ndarray,
    positive_counts: np.ndarray,
    min_recall: float,
    meets_min_score: np.ndarray,
) -> tuple[float, float, float]:
    """Return the highest threshold that reaches ``min_recall`` and accepts every logit flagged in
    ``meets_min_score``, with its recall and precision. Each is NaN if its denominator is zero.
    """
    true_positives, false_positives = (
        counts[::-1].cumsum()[::-1] for counts in (positive_counts, negative_counts)
    )
    index = min(
        [
            np.flatnonzero(true_positives >= min_recall * true_positives[0])[-1],
            *meets_min_score.nonzero()[0][:1],
        ]
    )
    with np.errstate(invalid="ignore"):
        metrics = true_positives[index] / np.array(
            [true_positives[0], true_positives[index] + false_positives[index]]
        )
    return logits[index] if index else -np.inf, *metrics


def _filter_valid_findings(findings: DataFrame) -> DataFrame:
    before, value, after = (
        coalesce(column, lit("")).cast("binary") for column in _SNIPPET_COLUMNS
    )
    snippets = findings.select(
        substring(before, -BYTES_BEFORE, BYTES_BEFORE).alias("before"),
        value.alias("value"),
        substring(after, 1, BYTES_AFTER).alias("after"),
        col("label").cast("int"),
    )
    return snippets.where("length(value) > 0 AND label IN (0, 1)").distinct()


def _require_both_labels(counts: np.ndarray) -> None:
    if not counts.all():
        raise ValueError("too few findings: secrets and false alarms are both needed")


def _stratified_sample(
    findings: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample findings with equal quotas by label and by whether the value contains a digit,
    because plain words far outnumber the hard negatives."""
    eligible = findings.where(
        sum(map(length, _SNIPPET_COLUMNS)) <= max_bytes // max_rows
    )
    stratum = 2 * col("label") + col("value").cast("string").rlike("[0-9]").cast("int")
    sort_keys = [xxhash64(*_SNIPPET_COLUMNS, lit(seed)), *_SNIPPET_COLUMNS]
    return pa.concat_tables(
        eligible.where(stratum == stratum_id)
        .orderBy(*sort_keys)
        .limit(max_rows // 4)
        .toArrow()
        for stratum_id in range(4)
    )


def _to_snippets(findings: pa.Table | pa.RecordBatch) -> list[Snippet]:
    return list(zip(*(findings[column].to_pylist() for column in _SNIPPET_COLUMNS)))


def _compute_score_histogram(network: CharNetwork, findings: DataFrame) -> np.ndarray:
    """Count findings by length class, label and logit bin."""
    with_length_class = findings.withColumn(
        "is_long", (length("value") >= LONG_VALUE_LENGTH).cast("int")
    )
    scored = with_length_class.mapInArrow(
        partial(_score_batches, network), "is_long int, label int, step long"
    )
    counts = np.zeros((2, 2, 2 * _MAX_STEPS + 1))
    for *index, count in scored.groupBy(*scored.columns).count().collect():
        counts[tuple(index)] = count
    return counts


def _score_batches(network: CharNetwork, batches: Batches) -> Batches:
    for batch in batches:
        bins = np.floor(network.log_odds(_to_snippets(batch)) / _RATING_STEP).astype(
            np.int64
        )
        bins = bins.clip(-_MAX_STEPS, _MAX_STEPS) + _MAX_STEPS
        yield batch.select(["is_long", "label"]).append_column("step", pa.array(bins))


def _to_code_point_offsets(text: bytes, secrets: list[tuple]) -> list[tuple]:
    if not secrets or text.isascii():
        return secrets
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    # Matches are ASCII-only, so all offsets within a match shift by the same amount.
    shifts = continuation_offsets.searchsorted(
        [start for _, start, *_ in secrets]
    ).tolist()
    return [
        (kind, start - shift, stop - shift, score, match_start - shift)
        for (kind, start, stop, score, match_start), shift in zip(secrets, shifts)
    ]


def _mask_secrets(text: bytes, secrets: list[tuple], mask: bytes) -> str:
    unmasked_parts, masked_end = [], 0
    for _, start, stop, *_ in secrets:
        if start > masked_end or not unmasked_parts:
            unmasked_parts.append(text[masked_end:start])
        masked_end = max(masked_end, stop)
    return mask.join([*unmasked_parts, text[masked_end:]]).decode(errors="replace")
