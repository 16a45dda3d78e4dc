"""End-to-end tests of the queries and pipeline on corpus directories. All credentials are fake test data."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from caseflow.llm import queries
from caseflow.llm.corpus import resolve_binary_labels, read_corpus, sample_texts
from caseflow.session import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import (
    assert_same_rows,
    get_reference_sql,
    rows_of,
    run_duckdb_sql,
    values,
)


def write_corpus(
    spark: SparkSession,
    corpus_dir: Path,
    document_rows: list[tuple],
    benchmark_rows: list[tuple],
) -> str:
    tables = {
        "documents": make_documents(spark, document_rows),
        "benchmark": values(spark, "item_id long, text string", *benchmark_rows),
        "labels": values(spark, "doc_id long, quality int, toxic int"),
        "pages": values(spark, "page_id long, url string, html string"),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.benchmark_overlap])
def test_query_matches_reference_sql(spark, sample_folder, query):
    assert_same_rows(
        query(spark, sample_folder),
        run_duckdb_sql(sample_folder, get_reference_sql(query)),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.page_texts,
        queries.benchmark_overlap,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(spark, tmp_path, [], [])).collect() == []


def test_secret_digest_covers_only_fixed_patterns(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, [(1, "q7Zk2VxP9mWb4LcT8rYd passwd=hunter2"), (2, None)], []
    )
    assert rows_of(queries.secret_findings(spark, corpus_dir)) == [
        (
            1,
            1,
            0,
            0,
            sha256(b"assign:21:35").hexdigest(),
            "random:0:20,assign:21:35",
            1,
        ),
        (2, 0, 0, 0, sha256(b"").hexdigest(), "", 0),
    ]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    documents_df = make_documents(
        spark,
        [(doc_id, f"{doc_id // 4:010d}") for doc_id in range(80)] + [(80, "x" * 99)],
    )
    labels_df = resolve_binary_labels(
        documents_df.selectExpr("doc_id", "int(doc_id >= 40) AS toxic"), "toxic"
    )
    sample = sample_texts(documents_df, labels_df, {0: 3, 1: 11}, bytes_per_label=55)
    assert (
        Counter(sample["label"].to_pylist()) == {0: 3, 1: 5}
        and len(sample["text"].unique()) == 8
    )
    assert sample == sample_texts(
        documents_df.repartition(5), labels_df, {0: 3, 1: 11}, bytes_per_label=55
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    leaked_text = generate_text(50, 12)
    rows = [
        (1, generate_text(1, 800)),
        (2, generate_text(1, 800) + " again"),
        (3, " | ".join(generate_text(3, 60).split())),
        (4, f"{generate_text(4, 60)} {leaked_text}"),
        (5, f"{generate_text(5, 60)} password=hunter22", "en", "b"),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, rows + EDGE_CASE_ROWS, [(1, leaked_text)]
    )
    documents_df, counts_by_stage = read_corpus(spark, corpus_dir, "documents"), {}
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, corpus_dir), name)
        counts_by_stage[name] = Counter(
            row.doc_id for row in documents_df.select("doc_id").collect()
        )
        assert documents_df.dtypes == input_dtypes

    assert counts_by_stage["quality_rules"] == {
        1: 1,
        2: 1,
        4: 1,
        5: 1,
        905: 1,
        907: 3,
        None: 2,
    }
    assert counts_by_stage["near_dedup"] == {1: 1, 4: 1, 5: 1, 905: 1, 907: 2, None: 1}
    assert (
        counts_by_stage["decontamination"]
        == counts_by_stage["secret_scan"]
        == {1: 1, 5: 1, 905: 1, 907: 2, None: 1}
    )
    assert [counts_by_stage["source_mix"][doc_id] for doc_id in (5, 905, 907)] == [
        3,
        1,
        6,
    ]
    assert (
        documents_df.filter("doc_id = 5").first().text
        == f"{generate_text(5, 60)} [REDACTED]"
    )
