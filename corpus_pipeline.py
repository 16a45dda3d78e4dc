"""From raw documents to a training mix, in five stages.

Each stage takes the Spark session, the previous stage's output and the corpus table directory, and returns a
DataFrame with the same columns as its input, regardless of their names. Empty input produces empty output.

    spark-submit --py-files caseflow.zip corpus_pipeline.py --tables /data/corpus --target /data/mix
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from caseflow.llm import decontamination, mixing, quality, secret_scan, simhash
from caseflow.llm.corpus import read_corpus
from caseflow.llm.queries import plan_standard_mix
from caseflow.session import build_session, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short (including null or empty), repetitive or mostly boilerplate.

    The line classifier is trained on the documents in ``sf_dir``, since the labels refer to those documents.
    """
    model = quality.fit_line_model(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the lowest ID per group (nulls last)."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and rows without secrets are unchanged."""
    return secret_scan.redact_secrets(
        docs, secret_scan.fit_secret_model(secret_scan.generate_training_samples(docs))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) each source to its target weight. Null counts as a separate source."""
    return mixing.apply_mix(docs, plan_standard_mix(docs))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument("--target", required=True, help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.target)
