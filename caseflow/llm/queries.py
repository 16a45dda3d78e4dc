"""Queries that run each corpus operator with production parameters, given a Spark session and a data directory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import (
    backoff,
    decontamination,
    html_text,
    mixing,
    quality,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
)
from caseflow.llm.corpus import read_corpus

URL_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)

# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return url_filter.classify_urls(read_corpus(spark, sf_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the ids are held out of training and calibration.

    ``predicted`` uses the default threshold for all languages; ``flagged`` uses the per-language threshold.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_corpus(spark, sf_dir, "documents")
    labels = read_corpus(spark, sf_dir, "labels").filter(~held_out)
    scored = toxicity.flag_toxic(
        documents, toxicity.fit_toxicity(documents, labels), labels
    )
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each document against the base quality rules and the minimum content share."""
    documents = read_corpus(spark, sf_dir, "documents")
    return quality.evaluate_quality(
        documents,
        quality.fit_line_model(documents, read_corpus(spark, sf_dir, "labels")),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_corpus(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return html_text.extract_text(read_corpus(spark, sf_dir, "pages"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and list the matching benchmark items."""
    documents, benchmark = (
        read_corpus(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    items = F.array_join("item_ids", ",")
    return (
        decontamination.find_overlap(documents, benchmark)
        .report()
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            "n_items",
            F.sha2(items, 256).alias("items_sha256"),
            "contaminated",
            items.alias("items"),
        )
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose budget is the corpus size."""
    columns = ("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    return plan_standard_mix(read_corpus(spark, sf_dir, "documents")).select(*columns)


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Build the mixing plan for ``documents`` using :data:`SOURCE_WEIGHTS`."""
    sizes = mixing.compute_document_sizes(documents)
    return mixing.plan_mix(
        sizes,
        mixing.compute_source_targets(
            sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
        ),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document using leave-one-out trigram counts from the rest of the corpus."""
    return backoff.backoff_scores(read_corpus(spark, sf_dir, "documents"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the secrets in each document, with counts per kind and a digest of the fixed-pattern matches."""
    documents = read_corpus(spark, sf_dir, "documents")
    findings = secret_scan.find_secrets(
        documents,
        secret_scan.fit_secret_model(secret_scan.generate_training_samples(documents)),
    )
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return findings.select(
        "doc_id",
        *map(_span_count, kinds),
        F.sha2(_format_spans(_filter_spans(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        _span_count(secret_scan.TOKEN_PATTERN.kind),
    )


def _filter_spans(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _span_count(kind: str) -> Column:
    return F.size(_filter_spans(kind)).cast("long").alias(f"n_{kind}")


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
