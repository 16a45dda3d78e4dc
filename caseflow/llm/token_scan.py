"""Per-document token counts for flat token files without an index.

Each file contains only fixed-width token ids, with a separator id after each document. Files are read in fixed-size
blocks, so even a single file is processed in parallel. Each block is searched for the separator in one vectorised
comparison, and a prefix scan gives each block the number of preceding documents and the end offset of the last one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.joins import join_lookup
from caseflow.operators.ordered import (
    max_before,
    running,
    slice_large_groups,
    sum_before,
)
from caseflow.session import materialize

BLOCKS_PER_TASK = 8


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Return the ``path`` and ``length`` in bytes of each file under ``directory``, without reading its contents."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(directory).select("path", "length")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within that filesystem."""
    scheme, delimiter, remainder = path.partition(":/")
    if not delimiter:
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(remainder, safe='/:@')}"
    )


def count_tokens(
    files_df: DataFrame, separator: int, dtype: str = "<u2", block_tokens: int = 1 << 21
) -> DataFrame:
    """Return one row per document in the files listed by ``path`` and ``length`` in ``files_df``.

    Each row has the document's ``path``, its 0-based ``ordinal`` in the file, its ``start`` token offset, and
    ``n_tokens`` excluding the separator. Consecutive separators yield a document of 0 tokens. Tokens after a file's
    last separator form a document with ``terminated`` set to false. Empty files have no documents, and a trailing
    partial token is ignored. Input rows are deduplicated by path, and rows containing a null are skipped.
    """
    token_bytes = np.dtype(dtype).itemsize
    valid_files_df = files_df.filter(
        F.col("path").isNotNull() & (F.col("length") >= token_bytes)
    )
    sizes_df = valid_files_df.groupBy("path").agg(
        F.expr(f"max(length) div {token_bytes}").alias("file_tokens")
    )
    block_offsets = F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    blocks_df = materialize(
        sizes_df.withColumn("first", F.explode(block_offsets)), "token-blocks"
    )
    document_ends_df = blocks_df.repartition(
        blocks_df.count() // BLOCKS_PER_TASK + 1, "path", "first"
    ).mapInArrow(
        partial(
            _find_document_ends,
            separator=separator,
            dtype=dtype,
            block_tokens=block_tokens,
        ),
        "path string, file_tokens long, first long, ends array<long>",
    )
    return _stitch_documents(materialize(document_ends_df, "document-ends"))


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], separator: int, dtype: str, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end offsets, relative to the start of the file. Blocks with none are skipped."""
    token_bytes = np.dtype(dtype).itemsize
    for block in (block for batch in batches for block in batch.to_pylist()):
        offset = block["first"]
        file_tokens = block["file_tokens"]
        num_tokens = min(block_tokens, file_tokens - offset)
        filesystem, path = resolve_filesystem(block["path"])
        with filesystem.open_input_file(path) as file:
            tokens = np.frombuffer(
                file.read_at(num_tokens * token_bytes, offset * token_bytes),
                dtype,
                num_tokens,
            )
        ends = offset + np.flatnonzero(tokens == separator)
        if offset + num_tokens == file_tokens and tokens[-1] != separator:
            ends = np.append(ends, file_tokens)
        if len(ends):
            yield pa.RecordBatch.from_pylist([{**block, "ends": ends}])


def _stitch_documents(blocks_df: DataFrame) -> DataFrame:
    """Convert per-block end offsets into one row per document. A document may span any number of blocks."""
    stats_df = blocks_df.select(
        "path",
        "first",
        F.size("ends").alias("count"),
        F.element_at("ends", -1).alias("last"),
    )
    prefix_scan_df = running(
        slice_large_groups(stats_df, ["path"], ["first"]),
        ["path"],
        ["first"],
        ended_before=sum_before(F.col("count")),
        last_end=max_before(F.col("last")),
    ).select("path", "first", "ended_before", "last_end")
    blocks_df = join_lookup(blocks_df, prefix_scan_df, ["path", "first"], "inner")
    previous_ends = F.slice(
        F.array_prepend("ends", F.coalesce("last_end", F.lit(-1))), 1, F.size("ends")
    )
    bounds = F.posexplode(
        F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("end"))
    )
    start = F.col("bounds.previous") + 1
    end = F.col("bounds.end")
    return blocks_df.select(
        "path", "file_tokens", "ended_before", bounds.alias("place", "bounds")
    ).select(
        "path",
        (F.col("ended_before") + F.col("place")).alias("ordinal"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < F.col("file_tokens")).alias("terminated"),
    )
