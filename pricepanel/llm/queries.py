"""Run each operator with its production settings on a directory of ``<name>.parquet`` tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has
``doc_id`` and ``quality``; ``embeddings`` has ``vec_id``, ``embedding`` and ``label``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from pricepanel.llm.alignment import align_tokenizers
from pricepanel.llm.documents import remove_spans, total_span_bytes, join_spans
from pricepanel.llm.embedding_dedup import embedding_components
from pricepanel.llm.language import LanguageIdentifier
from pricepanel.llm.mixing import build_mix_plan, cyclic_weights
from pricepanel.llm.packing import pack_documents
from pricepanel.llm.passage_dedup import remove_repeated_passages
from pricepanel.llm.quality import QualityClassifier
from pricepanel.llm.secret_candidates import RULES
from pricepanel.llm.secret_labels import label_findings_by_rules, add_synthetic_findings
from pricepanel.llm.secret_scan import SecretScanner
from pricepanel.llm.shards import settle
from pricepanel.llm.simhash import simhash_components
from pricepanel.llm.suffix_dedup import (
    MIN_WORD_BYTES,
    filter_spans_by_length,
    find_repeated_spans,
)
from pricepanel.llm.top_k import quantise_vector, top_k
from pricepanel.runtime.files import escape_glob_path

SIMHASH_PARAMS = {"shingle_words": 3, "max_distance": 3}
MIX_PARAMS = {"weights": cyclic_weights([3, 1, 2]), "budget": 1.5, "max_repeats": 2}
MIN_REPEAT_BYTES = 400
MIN_REPEAT_WORDS = 50
MIN_COSINE = 0.93
MIN_QUALITY = 0.3


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input Parquet table without enforcing a schema."""
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    return simhash_components(
        read(spark, data_dir, "documents"), **SIMHASH_PARAMS
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return build_mix_plan(read(spark, data_dir, "documents"), **MIX_PARAMS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign each sequence a slot in a token-budget batch."""
    return pack_documents(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read(spark, data_dir, "documents")
    model = LanguageIdentifier.fit(docs.filter(~_in_fold(1, 3)))
    predictions = model.identify(docs.select("doc_id", "text"))
    return predictions.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth vector by quantised inner product."""
    vectors = read(spark, data_dir, "embeddings").select(
        col("vec_id").alias("id"),
        quantise_vector(col("embedding"), 64).alias("weights"),
    )
    return top_k(vectors, vectors.filter("id % 20 = 0"), 20).withColumnRenamed(
        "id", "vec_id"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate edges and connected component within its label."""
    return embedding_components(
        read(spark, data_dir, "embeddings"), threshold=MIN_COSINE
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each text's exact repeats of at least 400 bytes and hash the remaining text.

    A 50-word passage is usually shorter than that. ``text`` has those repeated passages removed
    as well, and ``n_removed_with_passages`` is the total number of bytes removed in that case.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    short_spans = find_repeated_spans(docs, MIN_WORD_BYTES * MIN_REPEAT_WORDS)
    long_spans = find_repeated_spans(docs, MIN_REPEAT_BYTES, within=short_spans)
    rows = join_spans(
        docs, settle(short_spans.toDF("key", "short").join(long_spans, "key", "left"))
    )
    text = coalesce("row.text", lit(""))
    metrics = {
        "n_bytes": octet_length(text).cast("long"),
        "n_removed": total_span_bytes(),
        "n_spans": size("spans").cast("long"),
        "kept_sha256": sha2(
            remove_spans(text, whole_characters=False).cast("binary"), 256
        ),
    }
    rows = rows.withColumns(metrics).withColumn("spans", coalesce("short", "spans"))
    return filter_spans_by_length(rows, MIN_REPEAT_BYTES, MIN_REPEAT_WORDS).select(
        "row.doc_id",
        *metrics,
        total_span_bytes().alias("n_removed_with_passages"),
        remove_spans(col("row.text"), whole_characters=True).alias("text"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report what was removed."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "repeated",
        size("spans").alias("n_spans"),
        "n_removed",
        "source_ids",
        "text",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` fifth from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = QualityClassifier.fit(
        docs, read(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )
    return model.score(docs).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and measure how common its links are."""
    return align_tokenizers(read(spark, data_dir, "documents")).measures()


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using the rules and a network trained on their findings.
    A rule's span covers its full match, including the variable name in an assignment.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scanner = SecretScanner.fit(add_synthetic_findings(label_findings_by_rules(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def sort_by_match_start(secrets: Column) -> Column:
        def add_sort_key(secret: Column, index: Column) -> Column:
            return struct(
                secret["match_start"].alias("start"), index, secret.alias("secret")
            )

        return sort_array(transform(secrets, add_sort_key))["secret"]

    def format_spans(secrets: Column) -> Column:
        def format_span(secret: Column) -> Column:
            return concat_ws(":", secret["kind"], secret["match_start"], secret["stop"])

        return array_join(transform(sort_by_match_start(secrets), format_span), ",")

    return scanner.scan(docs).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        sort_by_match_start(col("secrets"))["score"].alias("scores"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
