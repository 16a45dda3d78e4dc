"""Streaming ingestion of CSV dumps of the trail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.extracts import (
    add_up_tallies,
    get_quarantined_lines,
    get_valid_records,
    line_verdict_counts,
    parse_dump_lines,
)
from caseflow.session import cached
from caseflow.sources.stored import KeyedTable, StoredTable
from caseflow.streaming.job import StreamJob


class DumpIngest(StreamJob):
    """Appends valid records to ``typed`` and invalid lines to ``quarantine``, with per-file counts in ``tallies``.

    Accepts any stream with ``file_name`` and ``line`` columns, such as the result of
    :func:`caseflow.sources.tables.stream_text_files` on a landing directory.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        super().__init__(spark, target)
        self.typed = StoredTable(spark, f"{target}/typed")
        self.quarantine = StoredTable(spark, f"{target}/quarantine")
        self.tallies = KeyedTable(
            spark, f"{target}/tallies", add_up_tallies, part_by="file_name"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Validate each line and parse it into typed columns."""
        return parse_dump_lines(stream_df)

    def process(self, batch_df: DataFrame, label: str) -> None:
        """Write the batch's valid records, quarantined lines and line counts."""
        with cached(batch_df) as lines:
            self.typed.append(get_valid_records(lines), label)
            self.quarantine.append(get_quarantined_lines(lines), label)
            self.tallies.upsert(line_verdict_counts(lines), label)
