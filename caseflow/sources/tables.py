"""Batch and streaming readers that apply the declared schemas of the input tables."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from caseflow.functions.dates import timestamp_ntz_literal
from caseflow.functions.text import quoted
from caseflow.session import materialize
from caseflow.sources.schemas import SCHEMAS

# Tables whose strings are read unchanged. All others treat empty strings as null, matching the source database.
VERBATIM_TABLES = frozenset({"trail_extract", "entemp", "role_changes", "batch_logs"})

# Tables that grow with each extract and have an extract date column.
EXTRACTED_TABLES = frozenset({"entact", "trantrail"})

# The entity join key of each table that activities are joined to.
ENTITY_KEY_COLUMNS = {
    "ent": "tinsid",
    "trantrail": "tinsid",
    "entmod": "emodsid",
    "dialmod": "modsid",
}

# Maximum number of entity IDs (8 MB) to broadcast when pre-filtering those tables.
MAX_BROADCAST_ENTITIES = 1_000_000


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace-only strings are preserved."""
    columns = ((quoted(name), data_type) for name, data_type in df.dtypes)
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if data_type == "string" else name
            for name, data_type in columns
        )
    )


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet export of a database table with the given schema, converting empty strings to null."""
    return empty_to_null(spark.read.schema(schema).parquet(path))


@dataclass(frozen=True)
class Tables:
    """Lazily loads input tables by name.

    ``stored`` maps a table name to its raw DataFrame, so ``Tables(spark.table)`` reads from the catalog.
    """

    stored: Callable[[str], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Tables:
        """Create a loader for tables at ``<folder>/<name>.parquet``, each a single file or a directory."""
        return cls(
            lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            )
        )

    def read(self, name: str, where: Column | None = None) -> DataFrame:
        """Read a table. ``where`` applies to the raw values, so string predicates can be pushed down to the scan."""
        df = self.stored(name) if where is None else self.stored(name).filter(where)
        return df if name in VERBATIM_TABLES else empty_to_null(df)

    def extracted_before(self, cutoff: datetime) -> Tables:
        """Return a loader that excludes rows extracted at or after ``cutoff``. Null extract dates are kept."""

        def load_before_cutoff(name: str) -> DataFrame:
            df = self.stored(name)
            if name not in EXTRACTED_TABLES:
                return df
            return df.filter(
                F.col("extrdt").isNull()
                | (F.col("extrdt") < timestamp_ntz_literal(cutoff))
            )

        return Tables(load_before_cutoff)

    def for_activities(self, where: Column) -> Tables:
        """Return a loader limited to activities matching ``where``. Other tables keep at least their entities' rows.

        This triggers a Spark job to count those entities. If they are few enough to broadcast, a semi join prunes the
        entity tables before any shuffle. Otherwise they are left unfiltered, since a shuffle join would save nothing.
        """
        activities = self.stored("entact").filter(where)
        entity_ids = materialize(
            activities.select(F.col("actsid").alias("_entity")).distinct(), "entities"
        )
        join_keys = (
            ENTITY_KEY_COLUMNS if entity_ids.count() <= MAX_BROADCAST_ENTITIES else {}
        )

        def load_filtered(name: str) -> DataFrame:
            if name in join_keys:
                return self.stored(name).join(
                    F.broadcast(entity_ids),
                    F.col(join_keys[name]) == F.col("_entity"),
                    "semi",
                )
            return activities if name == "entact" else self.stored(name)

        return Tables(load_filtered)


def read_table(
    spark: SparkSession, folder: str, name: str, where: Column | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; see :meth:`Tables.read`."""
    return Tables.in_folder(spark, folder).read(name, where)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files of ``<folder>/<name>.parquet``, reading each file once, oldest first."""
    # The file source requires a directory or a glob, and only a glob can also match a single file.
    path_glob = posixpath.join(
        re.sub(r"([*?\[\]{}\\])", r"\\\1", folder), f"{{{name}.parquet}}"
    )
    df = (
        _file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(path_glob)
    )
    return df if name in VERBATIM_TABLES else empty_to_null(df)


def stream_text_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from a landing directory as ``file_name`` and ``line`` rows, reading each file once."""
    lines = _file_stream_reader(spark, files_per_batch).text(landing_dir)
    # Spark URI-encodes the file name but leaves "+" literal, so escape it or url_decode would turn it into a space.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line"))


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
