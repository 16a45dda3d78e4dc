"""File exports that preserve values on a write/read round trip."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caseflow.sources.files import StorageDirectory

# Subdirectories for the current export and for staged or superseded exports. Spark readers skip the latter.
CURRENT, HIDDEN = "current", "_other"

# Spark's defaults would trim whitespace, split rows on embedded newlines and truncate timestamps to milliseconds.
EXPORT_OPTIONS = {
    "csv": {
        "header": "true",
        "quoteAll": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "mode": "FAILFAST",
        # Multiline CSV files are not splittable, so keep each file small.
        "maxRecordsPerFile": "1000000",
    },
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "mode": "FAILFAST",
    },
    "parquet": {},
}


class ExportResult(NamedTuple):
    """An export's output directory and a DataFrame that reads it back with the declared schema."""

    path: str
    rows: DataFrame


def export_report(df: DataFrame, output_dir: str, file_format: str) -> ExportResult:
    """Export ``df`` as ``csv``, ``json`` or ``parquet`` to ``<output_dir>/current``, replacing the previous export.

    The output is a plain directory of files that any tool can read. The previous export stays in place
    until the new one is complete and is then archived; nothing else in ``output_dir`` is modified. Like the
    database, CSV does not distinguish empty strings from nulls.
    """
    if file_format not in EXPORT_OPTIONS:
        raise ValueError(
            f"format must be one of {sorted(EXPORT_OPTIONS)}, not {file_format!r}"
        )
    storage = StorageDirectory(df.sparkSession, output_dir)
    options = EXPORT_OPTIONS[file_format]
    attempt_id = uuid.uuid4().hex
    df.write.options(**options).save(
        f"{storage.path}/{HIDDEN}/new-{attempt_id}", file_format
    )
    if storage.exists(CURRENT):
        storage.rename(CURRENT, f"{HIDDEN}/old-{attempt_id}")
    storage.rename(f"{HIDDEN}/new-{attempt_id}", CURRENT)
    path = f"{storage.path}/{CURRENT}"
    return ExportResult(
        path, df.sparkSession.read.load(path, file_format, df.schema, **options)
    )


def list_superseded_exports(spark: SparkSession, output_dir: str) -> list[str]:
    """List the paths of archived exports in ``output_dir``, which a retention job may delete."""
    storage = StorageDirectory(spark, output_dir)
    return [
        f"{storage.path}/{HIDDEN}/{name}"
        for name in storage.list(HIDDEN)
        if name.startswith("old-")
    ]
