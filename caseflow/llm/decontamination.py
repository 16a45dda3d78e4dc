"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in Spark functions.

Each window of a benchmark item is a set of (offset, shingle) pairs. A document span of the same length matches the
window if it has enough of those shingles at the same offsets. Any match must include one of the window's rarest
shingles (its prefix), so only those are joined to the corpus. Length and position filters prune the candidates, and
the rest are verified against the shingle text. The corpus is scanned once, and its text is never shuffled.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    resample_documents,
    text_hash,
)
from caseflow.operators.joins import join_lookup
from caseflow.session import materialize

# Word separators: all non-alphanumeric ASCII characters.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
WINDOW_WORDS = 10
SHINGLE_WORDS = 3


class OverlapResult(NamedTuple):
    """The result of :func:`find_overlap`."""

    # The document key and ``n_words`` of each corpus row.
    documents: DataFrame
    # One row per window occurrence: the document key, ``window_id``, and ``start`` and ``length`` in words.
    occurrences: DataFrame
    # Maps each ``window_id`` to every ``item_id`` that contains it.
    items: DataFrame

    def report(self) -> DataFrame:
        """Return benchmark overlap statistics for each corpus row.

        ``n_hit`` counts how many of its ``n_words`` are covered by an occurrence, and ``contaminated`` is true if any
        are. ``item_ids`` lists the ``n_items`` distinct matching items, sorted as strings. An item with a null id
        still counts as contamination, but is not listed.
        """
        end = F.col("start") + F.col("length")
        preceding_rows = (
            Window.partitionBy(*DOCUMENT_KEY)
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        newly_covered = F.greatest(
            end - F.greatest("start", F.max(end).over(preceding_rows)), F.lit(0)
        )
        hit_counts = (
            self.occurrences.withColumn("hit", newly_covered)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sum("hit").alias("n_hit"))
        )

        matched_windows = self.occurrences.select(*DOCUMENT_KEY, "window_id").distinct()
        matched_items = join_lookup(matched_windows, self.items, ["window_id"], "inner")
        item_lists = matched_items.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )

        report_df = self.documents
        for aggregate_df in (hit_counts, item_lists):
            report_df = join_lookup(
                report_df, aggregate_df, DOCUMENT_KEY, nulls_match=True
            )
        n_hit = F.zeroifnull("n_hit")
        item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
        return report_df.select(
            "doc_id",
            F.col("n_words").cast("long"),
            n_hit.alias("n_hit"),
            F.size(item_ids).cast("long").alias("n_items"),
            item_ids.alias("item_ids"),
            (n_hit > 0).alias("contaminated"),
        )


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> OverlapResult:
    """Find all occurrences of benchmark windows in the full text of every document.

    Tokenization lowercases ASCII letters and splits on non-alphanumeric ASCII characters. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches where at least
    ``min_containment`` of its three-word shingles appear at the expected offsets: the default requires an exact match,
    and lower values allow word substitutions. A null text has no words, and an item without words has no windows.
    Duplicate rows in either table do not affect the result, except that every row of ``documents`` is reported.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize("text").alias("words")
    ).filter(F.size("words") > 0)
    item_windows = items.select(
        "item_id", F.explode(_word_ngrams(F.col("words"), window_words)).alias("window")
    ).distinct()
    windows_with_ids = (
        item_windows.select("window")
        .distinct()
        .withColumn("window_id", F.monotonically_increasing_id())
    )
    windows = materialize(windows_with_ids, "benchmark-windows")
    window_shingles = materialize(
        _window_shingles(windows, min_containment), "window-shingles"
    )

    scanned = materialize(
        _find_shingle_matches(documents, window_shingles), "shared-shingles"
    )
    matches = scanned.filter(F.col("shingle").isNotNull()).drop("is_first")
    candidates = _generate_candidates(
        matches,
        broadcast_if_small(
            materialize(
                _select_prefix_shingles(window_shingles, matches), "window-prefixes"
            )
        ),
    )
    return OverlapResult(
        scanned.filter("is_first").select(*DOCUMENT_KEY, "n_words"),
        materialize(
            _verify_candidates(
                candidates, broadcast_if_small(window_shingles), matches
            ),
            "occurrences",
        ),
        join_lookup(item_windows, windows, ["window"], "inner").drop("window"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop documents flagged by :func:`find_overlap`. Other rows, including null and empty texts, are kept as is."""
    overlap = find_overlap(documents, benchmark, window_words, min_containment)
    contaminated = join_lookup(
        overlap.documents,
        overlap.occurrences,
        DOCUMENT_KEY,
        "left_semi",
        nulls_match=True,
    )
    return resample_documents(
        documents,
        contaminated.groupBy(*DOCUMENT_KEY).agg(
            F.count("*").alias("rows"), F.lit(0).alias("copies")
        ),
    )


def _tokenize(column: str) -> Column:
    """Split text into words, lowercasing ASCII. A single ``translate`` is several times faster than a regex."""
    normalized = F.translate(
        column,
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), "")


def _word_ngrams(words: Column, n: int) -> Column:
    """Return the space-joined word n-grams, or one entry with all the words if there are fewer than ``n``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, n), " ")
    )


def _window_shingles(windows: DataFrame, min_containment: float) -> DataFrame:
    """Explode windows into shingles, with ``offset``, window ``length``, and ``needed`` and ``may_miss`` counts."""
    tokenized = windows.select("window_id", F.split("window", " ").alias("words"))
    shingle_sets = tokenized.select(
        "window_id",
        F.size("words").alias("length"),
        _word_ngrams(F.col("words"), SHINGLE_WORDS).alias("set"),
    )
    min_matches = F.ceil(
        F.size("set") * F.lit(min_containment).cast("decimal(10,9)")
    ).cast("int")
    return shingle_sets.select(
        "window_id",
        "length",
        min_matches.alias("needed"),
        (F.size("set") - min_matches).alias("may_miss"),
        F.posexplode("set").alias("offset", "shingle"),
    )


def _find_shingle_matches(
    documents: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Return every ``position`` at which a document contains a benchmark ``shingle``.

    Each document also keeps one row flagged ``is_first``, whose shingle may be null, to avoid rescanning the corpus.
    """
    # Only items of one or two words produce shingles shorter than SHINGLE_WORDS.
    distinct_widths = window_shingles.select(
        F.least("length", F.lit(SHINGLE_WORDS))
    ).distinct()
    widths = sorted(row[0] for row in distinct_widths.collect()) or [SHINGLE_WORDS]

    def build_shingles(width: int) -> Column:
        def shingle_at(word: Column, position: Column) -> Column:
            suffix_parts = (
                part
                for offset in range(1, width)
                for part in (F.lit(" "), F.get("words", position + offset))
            )
            return F.concat(word, *suffix_parts)

        return F.transform("words", shingle_at)

    tokenized = documents.select(
        "doc_id", text_hash(), _tokenize("text").alias("words")
    )
    shingled = tokenized.select(
        *DOCUMENT_KEY,
        F.size("words").alias("n_words"),
        F.concat(*map(build_shingles, widths)).alias("all"),
    )
    exploded = shingled.select(
        *DOCUMENT_KEY, "n_words", F.posexplode_outer("all").alias("index", "text")
    )
    benchmark_shingles = broadcast_if_small(
        window_shingles.select(F.col("shingle").alias("text"), "shingle").distinct()
    )
    return (
        join_lookup(exploded, benchmark_shingles, ["text"])
        .withColumn("is_first", F.zeroifnull("index") == 0)
        .filter(F.col("shingle").isNotNull() | F.col("is_first"))
        .select(
            *DOCUMENT_KEY,
            "n_words",
            F.try_mod("index", "n_words").alias("position"),
            "shingle",
            "is_first",
        )
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Select each window's prefix: its ``may_miss + 1`` shingles with the lowest corpus frequency."""
    frequencies = join_lookup(
        window_shingles, matches.groupBy("shingle").count(), ["shingle"]
    )
    by_frequency = Window.partitionBy("window_id").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    ranked = frequencies.withColumn("rank", F.row_number().over(by_frequency))
    in_prefix = (F.col("rank") <= F.col("may_miss") + 1) & F.col("count").isNotNull()
    return ranked.filter(in_prefix).select("shingle", "window_id", "offset", "length")


def _generate_candidates(matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Derive candidate ``start`` positions from prefix matches, keeping windows that fit within the document."""
    start = F.col("position") - F.col("offset")
    length_filter = F.col("n_words") >= F.col("length")
    position_filter = start.between(0, F.col("n_words") - F.col("length"))
    pairs = matches.join(prefixes, "shingle").filter(length_filter & position_filter)
    return pairs.select(*DOCUMENT_KEY, "window_id", start.alias("start")).distinct()


def _verify_candidates(
    candidates: DataFrame, window_shingles: DataFrame, matches: DataFrame
) -> DataFrame:
    """Keep the candidates that match enough of their window's shingles at the expected positions."""
    expected = candidates.join(window_shingles, "window_id").withColumn(
        "position", F.col("start") + F.col("offset")
    )
    join_keys = [*DOCUMENT_KEY, "position", "shingle"]
    matched = join_lookup(
        expected, matches.select(*join_keys), join_keys, "left_semi", nulls_match=True
    )
    match_counts = matched.groupBy(
        *DOCUMENT_KEY, "window_id", "start", "length", "needed"
    ).count()
    return match_counts.filter(F.col("count") >= F.col("needed")).drop(
        "needed", "count"
    )
