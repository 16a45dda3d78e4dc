"""Corpus table readers and shared utilities for keying, sampling, filtering and resampling documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.arrays import batch_slices
from caseflow.operators.joins import join_lookup
from caseflow.session import materialize

# doc_id may be null or duplicated, so the join key for documents also includes a hash of the text.
DOCUMENT_KEY = ("doc_id", "text_hash")

# Session config key for the broadcast size threshold, in bytes.
BROADCAST_BYTES_CONFIG_KEY = "spark.caseflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Approximate bytes of text a task processes per chunk, which bounds its array sizes. A text is never split.
CHUNK_BYTES = 1 << 20


def read_corpus(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    """Read ``<directory>/<table_name>.parquet``. Each table has at least the following columns.

    ``documents``: ``doc_id``, ``text``, ``lang``, ``source``. ``labels``: ``doc_id``, ``quality``, ``toxic``.
    ``benchmark``: ``item_id``, ``text``. ``pages``: ``page_id``, ``url``, ``html``.
    """
    return spark.read.parquet(f"{directory}/{table_name}.parquet")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_hash() -> Column:
    """Return the ``text_hash`` column of :data:`DOCUMENT_KEY`."""
    return F.xxhash64("text").alias("text_hash")


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: Column | str, batch_fn: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``batch_fn`` to chunks of :func:`sanitize_text` output in an Arrow UDF, producing one value per text."""

    def process_chunks(texts: pa.Array) -> pa.Array:
        chunk_slices = batch_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
        results = pa.concat_arrays(
            [batch_fn(texts[chunk_slice]) for chunk_slice in chunk_slices]
        )
        # Python workers are reused across tasks and would otherwise hold their peak memory for the rest of the job.
        pa.default_memory_pool().release_unused()
        return results

    return F.arrow_udf(process_chunks, result_type)(sanitize_text(text))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is within the threshold; larger inputs are shuffled.

    Estimating the size triggers a Spark job, so ``df`` should be materialized. Array columns must be numeric.
    """
    row_bytes = F.lit(16 + 8 * len(df.columns))
    for name, data_type in df.dtypes:
        if data_type == "string":
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif data_type.startswith("array"):
            row_bytes += 8 * F.zeroifnull(F.array_size(name))
    threshold = int(
        df.sparkSession.conf.get(
            BROADCAST_BYTES_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return (
        F.broadcast(df)
        if df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= threshold
        else df
    )


def resolve_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``. Values other than 0 and 1 are ignored; conflicts resolve to 1."""
    valid_labels = labels.filter(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull())
    return valid_labels.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))


def sample_texts(
    documents: DataFrame,
    labels: DataFrame | None,
    rows_per_label: Mapping[int, int],
    bytes_per_label: int,
) -> pa.Table:
    """Collect a bounded training sample of distinct, untruncated texts, with columns ``text`` and ``label``.

    ``labels`` is the output of :func:`resolve_binary_labels`; if None, every document gets label 0. Texts are sampled
    in hash order, so the result does not depend on partitioning. Texts that would exceed the byte budget are skipped.
    """
    text_sizes = documents.select(
        "doc_id", text_hash(), F.octet_length(sanitize_text("text")).alias("bytes")
    )
    labelled = (
        text_sizes.withColumn("label", F.lit(0))
        if labels is None
        else text_sizes.join(labels, "doc_id")
    )
    deduplicated = labelled.groupBy("text_hash").agg(
        F.max("label").alias("label"), F.max("bytes").alias("bytes")
    )
    label_samples = (
        deduplicated.filter(F.col("label") == label)
        .orderBy("text_hash")
        .limit(max_rows)
        for label, max_rows in rows_per_label.items()
    )
    bytes_used = Counter()
    selected = {"text_hash": [], "label": []}
    for hash_value, label, num_bytes in sorted(
        reduce(DataFrame.union, label_samples).collect()
    ):
        if bytes_used[label] + num_bytes <= bytes_per_label:
            bytes_used[label] += num_bytes
            selected["text_hash"].append(hash_value)
            selected["label"].append(label)
    sample_keys = F.broadcast(
        documents.sparkSession.createDataFrame(
            pa.table(selected), "text_hash long, label int"
        )
    )
    texts = documents.select(text_hash(), sanitize_text("text").alias("text")).join(
        sample_keys, "text_hash"
    )
    return texts.distinct().toArrow().sort_by("text_hash").select(["text", "label"])


def resample_documents(documents: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Drop or replicate documents, preserving all their columns.

    For each key, ``copy_counts`` gives the number of input ``rows`` in ``documents`` and of ``copies`` to output.
    Its other columns form the join key: :data:`DOCUMENT_KEY`, plus any additional document columns. Only keys whose
    count changes are joined, so no text is shuffled as long as those are few enough to broadcast.
    """
    join_keys = [name for name in copy_counts.columns if name not in ("rows", "copies")]
    changes = broadcast_if_small(
        materialize(copy_counts.filter(F.col("rows") != F.col("copies")), "changes")
    )

    # Use positional aliases so that document columns cannot collide with the columns added here.
    aliases = {name: f"_{index}" for index, name in enumerate(documents.columns)}
    aliased_df = documents.toDF(*aliases.values())
    key_exprs = {
        key: F.xxhash64(aliases["text"]) if key == "text_hash" else F.col(aliases[key])
        for key in join_keys
    }
    passthrough_df = join_lookup(
        aliased_df, changes, key_exprs, nulls_match=True
    ).filter(F.coalesce("rows", F.lit(1)) == 1)
    duplicate_changes = changes.filter(
        (F.col("rows") > 1) & (F.col("copies") > 0)
    ).withColumn("identity", F.struct(*join_keys))
    deduplicated_df = join_lookup(
        aliased_df, duplicate_changes, key_exprs, "inner", nulls_match=True
    ).dropDuplicates(["identity"])
    explode_copies = F.explode(
        F.array_repeat(F.lit(True), F.coalesce("copies", F.lit(1)).cast("int"))
    )
    resampled_df = passthrough_df.unionByName(
        deduplicated_df.drop("identity")
    ).withColumn("copy", explode_copies)
    return resampled_df.select(*aliases.values()).toDF(*documents.columns)
