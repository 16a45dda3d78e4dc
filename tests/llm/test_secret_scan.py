"""Test secret span detection, redaction and model accuracy on unseen tokens. All credentials are fake test data."""

from __future__ import annotations

import string
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm import secret_scan
from tests.llm.corpora import EDGE_CASE_ROWS, row_counts, make_documents, generate_text
from tests.support import values

HEX = "0f1e2d3c4b5a69788796a5b4"
ACCESS = "AKIA" + "0EXAMPLE" * 2
RANDOM = "q7Zk2VxP9mWb4LcT8rYd"

SPAN_CASES = {
    '😀 API_Key\' : "hunter22" ok': [("assign", 2, 22)],
    f"token={HEX}": [("assign", 0, 30), ("hex", 6, 30)],
    f"({ACCESS}) {RANDOM}==.": [("access", 1, 21), ("random", 23, 45)],
    f"secret: {RANDOM}": [("assign", 0, 28)],
    "password=short token=token: abcdefg": [],
    "to\N{KELVIN SIGN}en=abcdefg ſecret=abcdefg passwd\t= abcdefg": [],
    "AKIA0EXAMPLE " + "a" * 10 + " 4111111111111111": [],
    generate_text(1, 30_000)
    + f" {HEX}": [
        ("hex", len(generate_text(1, 30_000)) + 1, len(generate_text(1, 30_000)) + 25)
    ],
}

BENIGN_IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByTagName internationalization MAXIMUM_RETRY_ATTEMPTS
    compute_running_average com/articles/how-to-bake-bread Donaudampfschifffahrt sha256WithEncryption
    annual-report-2024-final 2024-01-15/2024-02-20 NullPointerException antidisestablishmentarianism
    XXXXXXXXXXXXXXXXXXXX ------------------------
""".split()


@pytest.fixture(scope="module")
def model(spark) -> np.ndarray:
    return secret_scan.fit_secret_model(
        secret_scan.generate_training_samples(make_documents(spark, EDGE_CASE_ROWS))
    )


def test_finds_expected_spans(spark, model):
    rows = [*enumerate(SPAN_CASES), *EDGE_CASE_ROWS]
    findings = secret_scan.find_secrets(make_documents(spark, rows), model).collect()
    expected = Counter((row[0], tuple(SPAN_CASES.get(row[1], ()))) for row in rows)
    assert (
        Counter((row.doc_id, tuple(map(tuple, row.spans))) for row in findings)
        == expected
    )


@pytest.mark.parametrize(
    "alphabet", [string.hexdigits[:16], string.ascii_letters + string.digits]
)
def test_distinguishes_unseen_keys_from_benign_identifiers(model, alphabet):
    rng = Random(8)
    keys = ["".join(rng.choices(alphabet, k=24)) for _ in range(500)]
    assert (
        np.mean(
            [
                secret_scan.log_ratio(key, model) >= secret_scan.MIN_LOG_RATIO
                for key in keys
            ]
        )
        >= 0.95
    )
    assert [
        name
        for name in BENIGN_IDENTIFIERS
        if secret_scan.log_ratio(name, model) >= secret_scan.MIN_LOG_RATIO
    ] == []


def test_model_learns_from_training_labels(spark):
    rows = [("abab", True), ("aabb é", False), (None, True), ("abab", None)] * 20
    model = secret_scan.fit_secret_model(
        values(spark, "sample string, is_random boolean", *rows)
    )
    assert (
        secret_scan.log_ratio("ababab", model)
        > 0
        > secret_scan.log_ratio("aaabbb", model)
    )


def test_redaction_replaces_only_secrets(spark, model):
    rows = [(1, f"é token={HEX} and {RANDOM}"), *EDGE_CASE_ROWS]
    documents_df = make_documents(spark, rows).withColumn(
        "n_chars", F.lit(-1).cast("long")
    )
    redacted_df = secret_scan.redact_secrets(documents_df, model)
    expected = [
        (1, "é [REDACTED] and [REDACTED]", 27),
        *((row[0], row[1], -1) for row in EDGE_CASE_ROWS),
    ]
    assert redacted_df.dtypes == documents_df.dtypes and row_counts(
        redacted_df, "doc_id", "text", "n_chars"
    ) == Counter(expected)
