"""Mix data sources by target weights, using subset sum to match word budgets.

Each source is repeated for as many full epochs as its target allows. To fill the remainder, documents are counted by
exact size, a bounded knapsack sets a quota of extra documents per size, and seeded sampling selects the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.arrays import split_words
from caseflow.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    map_texts,
    resample_documents,
    text_hash,
)
from caseflow.operators.joins import join_lookup
from caseflow.operators.ordered import add_row_numbers, slice_large_groups
from caseflow.session import materialize

MAX_EPOCHS = 3

# Reserve at least this many words, or twice the largest document size, so the knapsack has room to find an exact sum.
MIN_FITTED_WORDS = 4096


def word_count(text: Column | str) -> Column:
    """Count the words in a text, splitting on ASCII whitespace. Returns 0 for null."""
    return map_texts(text, lambda texts: pa.array(split_words(texts)[1]), "long")


def compute_document_sizes(
    documents: DataFrame, size: Column | None = None
) -> DataFrame:
    """Materialize each row's document key, ``source`` and ``size`` (word count by default; null counts as 0)."""
    size = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    return materialize(
        documents.select("doc_id", text_hash(), "source", size.alias("size")),
        "document-sizes",
    )


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = sizes.select(
        F.lit(0).alias("all"), F.col("source").isNull().alias("unnamed"), "source"
    ).distinct()
    order_by = ["unnamed", "source"]
    numbered = add_row_numbers(
        slice_large_groups(materialize(sources, "sources"), ["all"], order_by),
        ["all"],
        order_by,
        "place",
    )
    weight_index = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return numbered.select(
        "source", F.get(F.lit(list(weight_cycle)), weight_index).alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``, its weighted share of ``budget``.

    ``budget`` defaults to the sum of all sizes. Targets are capped at ``max_epochs`` times the source size, and the
    excess is redistributed by weight until no target exceeds its cap. Null is treated as a regular source. Sources
    without a positive weight get a target of 0, and multiple weights for the same source are summed.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        join_lookup(source_sizes, weights, ["source"], nulls_match=True).fillna(
            {"weight": 0}
        ),
        "weights",
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    total_size, uncapped_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.sum(weight)
    ).first()
    budget = total_size if budget is None else budget

    share = F.lit(0.0)
    remaining_budget = budget
    prev_capped_count = 0
    while uncapped_weight:
        share = weight * remaining_budget / uncapped_weight
        exceeds_cap = share > cap
        capped_count, capped_total, uncapped_weight = sources.agg(
            F.count_if(exceeds_cap),
            F.zeroifnull(F.sum(F.when(exceeds_cap, cap))),
            F.sum(F.when(~exceeds_cap, weight)),
        ).first()
        if capped_count <= prev_capped_count:
            break
        remaining_budget = budget - capped_total
        prev_capped_count = capped_count
    return sources.select("source", "source_size", F.least(share, cap).alias("target"))


def plan_mix(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and words ``taken`` to each row of :func:`compute_document_sizes`.

    Copy counts within a source differ by at most one, and documents are never truncated. Each source's word total is
    as close to its target as :func:`fit_counts_to_budget` can get. Documents of size 0 are included once per full
    epoch. The plan is deterministic for the same rows and seed, regardless of partitioning. Duplicate rows count as
    separate documents.
    """
    histogram = join_lookup(
        sizes.groupBy("source", "size").count(), targets, ["source"], nulls_match=True
    )
    quota_schema = f"{histogram.schema.toDDL()}, epochs int, quota long"
    fitted = histogram.groupBy("source").applyInArrow(
        _compute_source_quotas, quota_schema
    )
    quotas = broadcast_if_small(materialize(fitted, "size-quotas"))

    # Salt each (source, size) group into sqrt(count) buckets ("lane") so that both window partitions stay small.
    group_keys = ["source", "size"]
    sample_hash = F.xxhash64(F.lit(seed), *DOCUMENT_KEY)
    rows = join_lookup(sizes, quotas, group_keys, nulls_match=True).withColumn(
        "lane", F.pmod(sample_hash, F.ceil(F.sqrt("count")))
    )
    preceding_buckets = (
        Window.partitionBy(*group_keys)
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = F.zeroifnull(F.sum(F.count("*")).over(preceding_buckets))
    bucket_offsets = rows.groupBy(*group_keys, "lane").agg(
        preceding_count.alias("drawn_before")
    )
    rows = rows.withColumn(
        "place",
        F.row_number().over(
            Window.partitionBy(*group_keys, "lane").orderBy(sample_hash, *DOCUMENT_KEY)
        ),
    )
    rows = join_lookup(rows, bucket_offsets, [*group_keys, "lane"], nulls_match=True)

    copies = F.col("epochs") + (
        F.col("drawn_before") + F.col("place") <= F.col("quota")
    ).cast("int")
    return rows.select(
        *DOCUMENT_KEY,
        *group_keys,
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each document, unchanged, as many times as ``plan`` specifies."""
    copy_counts = plan.groupBy(*DOCUMENT_KEY, "source").agg(
        F.count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    return resample_documents(documents, copy_counts)


def fit_counts_to_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: float
) -> np.ndarray:
    """Choose a count for each of the distinct ``sizes``, up to ``counts``, so the total is closest to ``budget``.

    Most of a large budget is first allocated proportionally. This preserves the size distribution and bounds the
    knapsack capacity by the largest size rather than the budget. The total is the closest achievable after that step.
    """
    max_size = int(sizes.max())
    total_size = int(sizes @ counts)
    sample_fraction = max(budget - max(MIN_FITTED_WORDS, 2 * max_size), 0) / max(
        total_size, 1
    )
    selected, carry = np.zeros_like(counts), 0.0
    for index in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        carry += sample_fraction * sizes[index] * counts[index]
        selected[index] = min(carry // sizes[index], counts[index])
        carry -= selected[index] * sizes[index]
    return selected + _knapsack(
        sizes, counts - selected, budget - int(sizes @ selected)
    )


def _knapsack(sizes: np.ndarray, counts: np.ndarray, budget: float) -> np.ndarray:
    """Solve bounded subset sum with dynamic programming. Ties are broken in favour of the smaller sum."""
    capacity = int(budget) + int(sizes.max()) + 1
    items = []
    for index in np.flatnonzero(sizes):
        # Binary splitting: items of 1, 2, 4, ... documents can represent any count that fits the capacity.
        available = min(counts[index], capacity // sizes[index])
        quantity = 1
        while available:
            items.append((index, min(quantity, available)))
            available = available - min(quantity, available)
            quantity = 2 * quantity
    np.random.default_rng(0).shuffle(items)

    target_sum = int(np.ceil(budget - 0.5))
    reachable = np.arange(capacity + 1) == 0
    backpointers = np.zeros(capacity + 1, np.int32)
    for item_index, (index, quantity) in enumerate(items):
        if reachable[target_sum]:
            break
        item_size = sizes[index] * quantity
        new_sums = (
            np.flatnonzero(reachable[:-item_size] & ~reachable[item_size:]) + item_size
        )
        reachable[new_sums], backpointers[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining:
        index, quantity = items[backpointers[remaining]]
        selected[index] += quantity
        remaining -= sizes[index] * quantity
    return selected


def _compute_source_quotas(histogram: pa.Table) -> pa.Table:
    """Add the number of full ``epochs`` and each size's ``quota`` of the remainder to one source's size histogram."""
    histogram = histogram.sort_by("size")
    epochs, remainder = divmod(
        histogram["target"][0].as_py() or 0, histogram["source_size"][0].as_py() or 1
    )
    quota = fit_counts_to_budget(
        histogram["size"].to_numpy(), histogram["count"].to_numpy(), remainder
    )
    histogram = histogram.append_column(
        "epochs", pa.array(np.full(len(quota), epochs, np.int32))
    )
    return histogram.append_column("quota", pa.array(quota))
