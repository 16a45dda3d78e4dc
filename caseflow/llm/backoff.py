"""Language model scoring with stupid backoff (Brants et al., 2007), using n-gram counts from the whole corpus.

The job has three stages: count, join and aggregate. Documents are exploded into n-grams, which are hash-partitioned.
Each partition builds its shard of the count table and joins it to its n-grams, then scores are summed per document.
Nothing is pruned or broadcast, so the model scales with the corpus.

One row per n-gram would shuffle many times the size of the corpus, so documents are processed in blocks. Each block's
n-grams are pre-aggregated, which also prevents skew from frequent n-grams, and those in the same partition are
shuffled as a single row of packed columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.arrays import (
    hash_strings,
    sizes_to_offsets,
    segment_ids,
    positions_in_segment,
    encode_normalized_words,
    splitmix64,
    batch_slices,
)
from caseflow.llm.corpus import sanitize_text, get_shuffle_partitions
from caseflow.session import materialize

ORDER = 3
BACKOFF_FACTOR = 0.4
BLOCK_BYTES = 10 << 20

# Number of hash bits in an n-gram key. With 10^11 distinct n-grams, about one in a million has a collision.
KEY_BITS = 56

# Approximate maximum number of corpus words per count table shard, which bounds the shard's memory usage.
WORDS_PER_SHARD = 2_000_000

NGRAMS_SCHEMA = "block long, n int, shard int, entries int, keys binary, counts binary"
JOINED_SCHEMA = "block long, n int, shard int, entries int, counts binary"


def backoff_scores(
    documents_df: DataFrame,
    training_df: DataFrame | None = None,
    order: int = ORDER,
    backoff_factor: float = BACKOFF_FACTOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row's full text using n-gram counts from ``training_df``, or leave-one-out counts if it is omitted.

    Words are lowercased and stripped of punctuation. A word's score is the count of its longest known n-gram divided
    by the count of that n-gram's context, multiplied by ``backoff_factor`` for each longer n-gram that is unseen.
    Unigrams use the total word count as their context. An out-of-vocabulary word is treated as one additional word
    with a count of 1. Words at the start of a text use whatever context is available.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``n_backoffs``, the summed ``log10_score`` and ``perplexity``.
    Null or empty text has a score of 0 and a null perplexity. Duplicate rows are treated as separate documents, so
    they contribute to each other's counts.
    """
    spark = documents_df.sparkSession
    blocks = _encode_blocks(documents_df.select("doc_id", "text"), block_bytes)
    training_blocks = (
        blocks
        if training_df is None
        else _encode_blocks(
            training_df.select(F.lit(0).alias("doc_id"), "text"), block_bytes
        )
    )
    training_word_count = _count_total_words(training_blocks)
    total_word_count = training_word_count + (
        0 if training_df is None else _count_total_words(blocks)
    )
    shards = max(
        2 * get_shuffle_partitions(spark), math.ceil(total_word_count / WORDS_PER_SHARD)
    )

    emit_ngrams = partial(_emit_ngram_counts, order=order, shards=shards)
    ngrams = blocks.mapInArrow(emit_ngrams, NGRAMS_SCHEMA)
    if training_df is not None:
        training_ngrams = training_blocks.mapInArrow(emit_ngrams, NGRAMS_SCHEMA).drop(
            "block"
        )
        ngrams = ngrams.drop("counts").unionByName(
            training_ngrams, allowMissingColumns=True
        )
    joined = ngrams.groupBy("shard").applyInArrow(_count_and_join, JOINED_SCHEMA)

    id_type = documents_df.schema["doc_id"].dataType.simpleString()
    scores = (
        blocks.groupBy("block")
        .cogroup(joined.groupBy("block"))
        .applyInArrow(
            partial(
                _sum_scores,
                order=order,
                factor=backoff_factor,
                total=training_word_count,
                leave_out=training_df is None,
            ),
            f"doc_id {id_type}, n_words long, n_unknown long, n_backoffs long, log10_score double",
        )
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _encode_blocks(documents_df: DataFrame, block_bytes: int) -> DataFrame:
    """Encode documents as word IDs, one block per row. Materialised so that later stages see the same blocks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), block_bytes
            ):
                vocabulary, word_ids, lengths = encode_normalized_words(
                    batch["text"][block_slice]
                )
                # Assign the smallest IDs to the most frequent words for better compression.
                frequency_order = np.argsort(
                    -np.bincount(word_ids, minlength=len(vocabulary)), kind="stable"
                )
                block = {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(lengths)], batch["doc_id"][block_slice]
                    ),
                    "lengths": [lengths],
                    "n_words": [len(word_ids)],
                    "n_distinct": [len(vocabulary)],
                    "words": [_compress_ints(np.argsort(frequency_order)[word_ids])],
                    "vocabulary": [
                        _compress_ints(
                            _hash_to_key(hash_strings(vocabulary))[frequency_order]
                        )
                    ],
                }
                yield pa.RecordBatch.from_pydict(block)

    blocks = documents_df.select(
        "doc_id", sanitize_text("text").alias("text")
    ).mapInArrow(
        encode,
        f"doc_ids array<{documents_df.schema['doc_id'].dataType.simpleString()}>, lengths array<long>, "
        "n_words long, n_distinct long, words binary, vocabulary binary",
    )
    return materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks"
    )


def _count_total_words(blocks: DataFrame) -> int:
    return blocks.agg(F.zeroifnull(F.sum("n_words"))).first()[0]


def _ngram_keys(
    block: dict, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each n from 1 to ``order``, yield n and the end positions and hash keys of the block's n-grams."""
    word_keys = _decompress_ints(block["vocabulary"], block["n_distinct"])[
        _decompress_ints(block["words"], block["n_words"])
    ]
    positions = positions_in_segment(np.array(block["lengths"]))
    keys = word_keys
    for n in range(1, order + 1):
        if n > 1:
            keys = _hash_to_key(
                splitmix64(splitmix64(np.roll(keys, 1)) + word_keys.view(np.uint64))
            )
        end_positions = np.flatnonzero(positions >= n - 1)
        yield n, end_positions, keys[end_positions]


def _emit_ngram_counts(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their local counts, sorted by key and range-partitioned into shards."""
    shard_start_keys = np.arange(shards + 1) * -(-(1 << KEY_BITS) // shards)
    for block in (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    ):
        for n, _, occurrences in _ngram_keys(block, order):
            keys, counts = np.unique(occurrences, return_counts=True)
            bounds = np.searchsorted(keys, shard_start_keys)
            non_empty_shards = np.flatnonzero(np.diff(bounds))
            shard_slices = [
                slice(bounds[shard], bounds[shard + 1]) for shard in non_empty_shards
            ]
            columns = {
                "block": np.full(len(non_empty_shards), block["block"]),
                "n": np.full(len(non_empty_shards), n, np.int32),
                "shard": non_empty_shards.astype(np.int32),
                "entries": np.diff(bounds)[non_empty_shards].astype(np.int32),
                "keys": pa.array(
                    [
                        _compress_ints(np.diff(keys[shard_slice], prepend=0))
                        for shard_slice in shard_slices
                    ],
                    pa.binary(),
                ),
                "counts": pa.array(
                    [
                        _compress_ints(counts[shard_slice])
                        for shard_slice in shard_slices
                    ],
                    pa.binary(),
                ),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _count_and_join(ngrams: pa.Table) -> pa.Table:
    """Aggregate one shard of the count table and return the corpus counts of each block's n-grams, in key order.

    Rows with null ``counts`` are lookup-only. Rows with a null ``block`` contribute counts but produce no output.
    """
    entry_counts = ngrams["entries"].to_pylist()
    keys = [
        np.cumsum(_decompress_ints(compressed.as_py(), size))
        for compressed, size in zip(ngrams["keys"], entry_counts)
    ]
    unique_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    corpus_counts = np.zeros(len(unique_keys), np.int64)
    np.add.at(corpus_counts, key_indices, _decompress_counts(ngrams))

    lookup_mask = ngrams["block"].is_valid()
    bounds = (
        span
        for span, is_lookup in zip(
            pairwise(sizes_to_offsets(entry_counts)), lookup_mask.to_pylist()
        )
        if is_lookup
    )
    joined_counts = pa.array(
        [
            _compress_ints(corpus_counts[key_indices[start:end]])
            for start, end in bounds
        ],
        pa.binary(),
    )
    return (
        ngrams.select(["block", "n", "shard", "entries"])
        .filter(lookup_mask)
        .append_column("counts", joined_counts)
    )


def _sum_scores(
    blocks: pa.Table,
    joined: pa.Table,
    *,
    order: int,
    factor: float,
    total: int,
    leave_out: bool,
) -> pa.Table:
    """Score every word in one block using its joined counts, and sum the scores per document."""
    (block,) = blocks.to_pylist()
    lengths = np.array(block["lengths"])
    doc_indices = segment_ids(lengths)
    context_counts = (total - lengths * leave_out)[doc_indices]
    scores = -np.log10(context_counts + 1)
    matched_order = np.zeros(len(doc_indices), np.int8)

    for n, end_positions, keys in _ngram_keys(block, order):
        key_indices = np.unique(keys, return_inverse=True)[1]
        counts = np.zeros(len(doc_indices), np.int64)
        counts[end_positions] = _decompress_counts(
            joined.filter(pc.equal(joined["n"], n)).sort_by("shard")
        )[key_indices]
        if leave_out:
            _, doc_ngram_indices, doc_ngram_counts = np.unique(
                doc_indices[end_positions] * len(keys) + key_indices,
                return_inverse=True,
                return_counts=True,
            )
            counts[end_positions] -= doc_ngram_counts[doc_ngram_indices]
        is_known = counts > 0
        scores[is_known], matched_order[is_known] = (
            np.log10(counts[is_known] / context_counts[is_known]),
            n,
        )
        context_counts = np.roll(counts, 1)

    backoffs = np.minimum(positions_in_segment(lengths) + 1, order) - np.maximum(
        matched_order, 1
    )
    sum_per_document = partial(np.bincount, doc_indices, minlength=len(lengths))
    columns = {
        "doc_id": pc.list_flatten(blocks["doc_ids"]),
        "n_words": lengths,
        "n_unknown": sum_per_document(matched_order == 0).astype(np.int64),
        "n_backoffs": sum_per_document(backoffs).astype(np.int64),
        "log10_score": sum_per_document(scores + backoffs * math.log10(factor)).astype(
            np.float64
        ),
    }
    return pa.table(columns)


def _hash_to_key(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - KEY_BITS)).view(np.int64)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers with a byte shuffle and zstd, dropping all-zero high-order byte planes."""
    byte_width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    byte_planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def _decompress_ints(compressed: bytes, count: int) -> np.ndarray:
    byte_width = compressed[0]
    value_bytes = np.zeros((count, 8), np.uint8)
    value_bytes.T[:byte_width] = np.frombuffer(
        pa.decompress(compressed[1:], byte_width * count, "zstd"), np.uint8
    ).reshape(byte_width, count)
    return value_bytes.view("<i8").ravel()


def _decompress_counts(table: pa.Table) -> np.ndarray:
    """Decompress and concatenate the counts of all rows, filling in zeros for rows with null ``counts``."""
    rows = zip(table["counts"].to_pylist(), table["entries"].to_pylist())
    arrays = (
        _decompress_ints(compressed, size) if compressed else np.zeros(size, np.int64)
        for compressed, size in rows
    )
    return np.concatenate([np.zeros(0, np.int64), *arrays])
