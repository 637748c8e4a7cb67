"""CLI for the corpus operators. Each command reads a Parquet table and writes a table or model."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from pricepanel.llm import queries
from pricepanel.llm.alignment import align_tokenizers
from pricepanel.llm.embedding_dedup import embedding_components
from pricepanel.llm.language import LanguageIdentifier
from pricepanel.llm.mixing import mix_sources, weights_by_name
from pricepanel.llm.packing import pack_documents
from pricepanel.llm.passage_dedup import remove_repeated_passages
from pricepanel.llm.passages import PassageConfig
from pricepanel.llm.quality import QualityClassifier
from pricepanel.llm.respelling import normalize_spelling
from pricepanel.llm.secret_labels import label_findings_by_rules, add_synthetic_findings
from pricepanel.llm.secret_scan import SecretScanner
from pricepanel.llm.simhash import drop_near_duplicates
from pricepanel.llm.spelling import explode_words, find_spelling_variants
from pricepanel.llm.suffix_dedup import strip_repeated_text
from pricepanel.llm.tokenizer_pair import TokenizerFiles
from pricepanel.llm.top_k import quantise_vector, top_k
from pricepanel.llm.url_lists import classify_captures
from pricepanel.runtime.files import HadoopFileSystem, escape_glob_path
from pricepanel.runtime.session import build_session


def _filter_urls(captures: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the captures allowed by the URL lists in effect at their fetch time."""
    classified_df = classify_captures(
        captures, _read(captures.sparkSession, args.lists)
    )
    return classified_df.filter("kept").drop("kept")


def _train_language(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a language identifier on the documents that have a language label."""
    LanguageIdentifier.fit(docs, sample_rows=args.sample_rows).save(
        docs.sparkSession, args.model
    )


def _filter_language(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents in which one known language reaches the minimum share of words."""
    model = LanguageIdentifier.load(docs.sparkSession, args.model)
    return model.keep_identified(docs, args.min_score)


def _train_quality(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a binary quality classifier on documents labelled 0 or 1."""
    labels_df = _read(docs.sparkSession, args.labels)
    model = QualityClassifier.fit(
        docs, labels_df, label=args.column, sample_rows=args.sample_rows
    )
    model.save(docs.sparkSession, args.model)


def _filter_quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Add a quality score to each document and keep those that meet the minimum score."""
    model = QualityClassifier.load(docs.sparkSession, args.model)
    return model.score(docs).filter(col("score") >= args.min_score)


def _dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the first document of each group."""
    return drop_near_duplicates(
        docs, shingle_words=args.shingle_words, max_distance=args.max_distance
    )


def _remove_repeats(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove long repeated substrings, optionally keeping the first occurrence."""
    options = {"min_words": args.min_words, "keep_first": args.keep_first}
    return strip_repeated_text(docs, args.min_bytes, **options)


def _remove_passages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove passages that are exact or near duplicates of passages in earlier documents."""
    config = PassageConfig(args.min_words, similarity=args.similarity, exact=args.exact)
    return remove_repeated_passages(docs, config)


def _list_findings(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List candidate secrets with rule-based labels for manual review."""
    return label_findings_by_rules(docs)


def _train_secrets(findings: DataFrame, args: argparse.Namespace) -> None:
    """Train a secret scanner on labelled findings and synthetic keys placed in their contexts."""
    findings = findings if args.as_given else add_synthetic_findings(findings)
    scanner = SecretScanner.fit(
        findings, min_recall=args.min_recall, sample_rows=args.sample_rows
    )
    scanner.save(findings.sparkSession, args.model)


def _scan_secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List the kind, position and score of each detected secret, omitting its value."""
    scanner = SecretScanner.load(docs.sparkSession, args.model)
    return scanner.scan(docs).select("doc_id", inline("secrets"))


def _redact_secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each detected secret with a mask."""
    return SecretScanner.load(docs.sparkSession, args.model).redact(docs, args.mask)


def _group_spellings(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Map each rare spelling variant to its much more frequent canonical spelling."""
    thresholds = {
        name: getattr(args, name) for name in ("min_length", "min_count", "min_ratio")
    }
    return find_spelling_variants(explode_words(docs), **thresholds)


def _normalize_spelling(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Replace each word found in the spellings table with its canonical spelling."""
    return normalize_spelling(docs, _read(docs.sparkSession, args.spellings))


def _align_tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Split each document into groups of tokens that span the same bytes in both tokenizers."""
    return align_tokenizers(
        docs, TokenizerFiles.read(args.a, args.b), keep_groups=True
    ).groups()


def _map_tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Map each token of tokenizer B to the A token that most often ends at the same offset."""
    return align_tokenizers(docs, TokenizerFiles.read(args.a, args.b)).token_map()


def _group_vectors(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Cluster the vectors of each label by cosine similarity and mark one per cluster as kept."""
    return embedding_components(vectors, threshold=args.min_cosine)


def _search(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Find the vectors with the highest quantised inner product for each query vector."""
    weights = quantise_vector(col("embedding"), args.scale).alias("weights")
    corpus_df, queries_df = (
        df.select(col("vec_id").alias("id"), weights)
        for df in (vectors, _read(vectors.sparkSession, args.queries))
    )
    return top_k(
        corpus_df, queries_df, args.k, skip_own=args.skip_own
    ).withColumnRenamed("id", "vec_id")


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Downsample and upsample documents so each named source has its target share of words."""
    weights = weights_by_name(dict(args.weights))
    return mix_sources(
        docs, weights, budget=args.budget, max_repeats=args.max_repeats, seed=args.seed
    )


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenise the documents and pack them into token-budget batches."""
    return pack_documents(
        docs,
        max_length=args.max_length,
        buckets=args.buckets,
        token_budget=args.token_budget,
        vocabulary_path=args.vocabulary,
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(escape_glob_path(path))


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m pricepanel.llm")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *path_args: str, **defaults
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, out=None)
        for path_arg in "input", *path_args:
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(default), default=default, help=f"default: {default}"
            )
        return subparser

    add_command("filter-urls", _filter_urls, "lists", "out")
    add_command("train-language", _train_language, "model", sample_rows=1000)
    add_command("filter-language", _filter_language, "model", "out", min_score=0.5)
    add_command(
        "train-quality",
        _train_quality,
        "labels",
        "model",
        column="quality",
        sample_rows=5000,
    )
    add_command(
        "filter-quality", _filter_quality, "model", "out", min_score=queries.MIN_QUALITY
    )
    add_command("dedup", _dedup, "out", **queries.SIMHASH_PARAMS)
    repeats_parser = add_command(
        "cut-repeats", _remove_repeats, "out", min_bytes=queries.MIN_REPEAT_BYTES
    )
    repeats_parser.add_argument(
        "--min-words", type=int, help="cut shorter repeats of so many words too"
    )
    repeats_parser.add_argument(
        "--keep-first", action="store_true", help="leave the earliest occurrence"
    )
    passage_defaults = {
        "min_words": PassageConfig.min_words,
        "similarity": PassageConfig.similarity,
    }
    add_command(
        "cut-passages", _remove_passages, "out", **passage_defaults
    ).add_argument(
        "--exact", action="store_true", help="miss nothing, at a much higher cost"
    )
    add_command("list-findings", _list_findings, "out")
    secrets_parser = add_command(
        "train-secrets", _train_secrets, "model", min_recall=0.99, sample_rows=20_000
    )
    secrets_parser.add_argument(
        "--as-given", action="store_true", help="generate no findings"
    )
    add_command("scan-secrets", _scan_secrets, "model", "out")
    add_command("redact-secrets", _redact_secrets, "model", "out", mask="[SECRET]")
    add_command(
        "group-spellings",
        _group_spellings,
        "out",
        min_length=6,
        min_count=5,
        min_ratio=5.0,
    )
    add_command("respell", _normalize_spelling, "spellings", "out")
    for name, job in ("align-tokens", _align_tokens), ("map-tokens", _map_tokens):
        tokens_parser = add_command(name, job, "out")
        tokens_parser.add_argument(
            "--a", metavar="PATH", help="a byte-level tokenizer's .json file"
        )
        tokens_parser.add_argument(
            "--b", metavar="PATH", help="a SentencePiece .model file"
        )
    add_command("group-vectors", _group_vectors, "out", min_cosine=queries.MIN_COSINE)
    search_parser = add_command("search", _search, "queries", "out", k=20, scale=64.0)
    search_parser.add_argument(
        "--skip-own", action="store_true", help="pass over a query's own vec_id"
    )
    mix_parser = add_command("mix", _mix, "out", budget=1.0, max_repeats=2.0, seed=0)
    mix_parser.add_argument(
        "--weights",
        nargs="+",
        required=True,
        type=_parse_source_weight,
        metavar="SOURCE=N",
    )
    add_command(
        "pack", _pack, "out", max_length=2048, buckets=16, token_budget=65_536
    ).add_argument(
        "--vocabulary",
        metavar="PATH",
        help="a .tiktoken file; default: that in TOKENIZER_DIR",
    )
    return parser


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run a command in an existing Spark session."""
    _execute(spark, _build_parser().parse_args(argv))


def _execute(spark: SparkSession, args: argparse.Namespace) -> None:
    # Fail fast: most operators run eagerly, so the final write would reject the path too late.
    if args.out and HadoopFileSystem(spark, args.out).exists(args.out):
        raise SystemExit(f"{args.out} exists already; give a new folder")
    result = args.job(_read(spark, args.input), args)
    if args.out:
        result.write.parquet(args.out)


def main() -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args()
    with build_session() as spark:
        _execute(spark, args)
