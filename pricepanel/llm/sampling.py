"""Draw a size-limited sample of labelled documents for training a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, length, lit, shiftrightunsigned, xxhash64

from pricepanel.llm.documents import text_bytes
from pricepanel.operators.joins import adaptive_lookup_join
from pricepanel.runtime.session import create_local_df
from pricepanel.runtime.workspace import ScratchTable


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int,
    max_bytes: int,
    seed: int,
    balanced: bool
) -> tuple[list[bytes], list]:
    """Sample up to ``max_rows`` full texts and their labels, totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are dropped, and ids are
    deduplicated. Ids are sampled by a seeded hash, so the result is independent of row order and
    partitioning, and only sampled texts are shuffled. Texts that would exceed the byte limit are
    skipped. With ``balanced``, each label gets about the same number of rows.
    """
    spark = docs.sparkSession
    valid_labels = labels.dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    candidates = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn(
        "draw", shiftrightunsigned(xxhash64("doc_id", lit(seed)), 1).cast("double")
    )
    if balanced:
        label_counts = labels.groupBy("label").count()
        with_counts = adaptive_lookup_join(
            candidates, label_counts, ["label"], spread_by=["doc_id"]
        )
        candidates = with_counts.selectExpr("doc_id", "label", "draw * count AS draw")
    sampled_labels = broadcast(candidates.orderBy("draw", "doc_id").limit(max_rows))
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "label", "draw").agg(
        F.min("text").alias("text")
    )
    with ScratchTable(deduplicated, spark) as sample:
        selected_ids, remaining_bytes = [], max_bytes
        for _, doc_id, size in sorted(
            sample.select("draw", "doc_id", length("text")).collect()
        ):
            if size <= remaining_bytes:
                selected_ids.append([doc_id])
                remaining_bytes -= size
        selected_df = broadcast(create_local_df(spark, selected_ids, "doc_id long"))
        table = sample.join(selected_df, "doc_id").toArrow().sort_by("doc_id")
    return table["text"].to_pylist(), table["label"].to_pylist()
