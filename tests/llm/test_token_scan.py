"""Test that scanning flat token files finds every document regardless of block boundaries."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseflow.llm.token_scan import count_tokens, list_token_files
from caseflow.operators.ordered import SLICE_ROWS_SETTING
from tests.llm.corpora import row_counts
from tests.support import settings, values

# A misaligned read of the two other tokens would decode as the separator.
SEPARATOR, OTHERS = 0x0102, [0x0200, 0x0001]
FILE_SCHEMA = "path string, length long, first string"


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 5), ("<u4", 1000)])
def test_finds_offset_and_length_of_every_document(
    spark, tmp_path, dtype, block_tokens
):
    doc_lengths_by_file = {
        "a b%20.bin": [0, 3, 0, 0, 2, 43, 4, 1, 9],
        "open.bin": [4, 17],
        "endless.bin": [12],
        "empty.bin": [],
    }
    expected = Counter()
    for name, lengths in doc_lengths_by_file.items():
        tokens = []
        for ordinal, length in enumerate(lengths):
            terminated = name.startswith("a") or ordinal < len(lengths) - 1
            expected[name, ordinal, len(tokens), length, terminated] += 1
            tokens += (OTHERS * length)[:length] + [SEPARATOR] * terminated
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x02" * (name == "open.bin")
        )

    files_df = list_token_files(spark, str(tmp_path))
    with settings(spark, {SLICE_ROWS_SETTING: "2"}):
        result_df = count_tokens(
            files_df.union(files_df), SEPARATOR, dtype, block_tokens
        )
    assert (
        row_counts(result_df.withColumn("path", F.substring_index("path", "/", -1)))
        == expected
    )


def test_skips_files_with_null_path_or_length(spark):
    assert not row_counts(
        count_tokens(
            values(spark, FILE_SCHEMA, (None, 8, "x"), ("/nowhere", None, "x")),
            SEPARATOR,
        )
    )
