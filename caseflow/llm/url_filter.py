"""Allow and block rules for URLs, applied by a sort-merge range join.

The sort key is the host with its labels reversed: ``www.example.org`` becomes ``org.example.www.``. A host and all its
subdomains therefore form one key range, and any two ranges are either nested or disjoint. Rules and URLs are sorted
together by that key, and a single pass maintains a stack of the hosts whose range contains the current key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import ascii_lower
from caseflow.llm.corpus import sanitize_text, get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Use several buckets per task to balance the load across tasks.
BUCKETS_PER_TASK = 4


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each row of ``pages_df``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from there to
    ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules_df`` has ``host``, ``path`` and ``verdict``, and may be of any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. ``rule`` is the rule's host concatenated with its path. The
    longest match wins, with ties going to the longer host and then to a block rule. If nothing matches, ``rule`` is
    null and the verdict is ``default``. A null rule path is treated as empty, and rules without a host or a known
    verdict are ignored.
    """
    url = sanitize_text("url")
    urls_df = pages_df.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules_df = rules_df.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    id_type = urls_df.schema["page_id"].dataType.simpleString()
    return (
        _partition_urls_with_rules(urls_df, rules_df)
        .repartition("cell")
        .withColumn("key", _reversed_host_key(F.col("host")))
        .sortWithinPartitions("cell", "key", F.col("verdict").isNull())
        .mapInArrow(
            _classify_sorted_urls,
            f"page_id {id_type}, host string, path string, rule string, verdict string",
        )
        .fillna({"verdict": default})
    )


def _reversed_host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _partition_urls_with_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Assign URLs a balanced partition key (``cell``) and replicate each rule to every cell where it could match.

    Hosts are bucketed by their last two labels; single-label rules are replicated to all buckets. To handle skew, each
    bucket is salted (``lane``) in proportion to its URL count, so a hot domain is spread over many cells.
    """
    spark = urls_df.sparkSession
    num_buckets = BUCKETS_PER_TASK * get_shuffle_partitions(spark)
    bucket = F.pmod(F.hash(F.substring_index("host", ".", -2)), F.lit(num_buckets))
    urls_df = urls_df.withColumn("bucket", bucket)
    counts = urls_df.groupBy("bucket").count().toArrow()
    fraction = F.col("count") / (pc.sum(counts["count"]).as_py() or 1)
    salts_df = F.broadcast(
        spark.createDataFrame(counts).select(
            "bucket", F.ceil(fraction * num_buckets).alias("lanes")
        )
    )

    buckets = F.when(F.col("host").contains("."), F.array(bucket)).otherwise(
        F.sequence(F.lit(0), F.lit(num_buckets - 1))
    )
    rules_df = rules_df.withColumn("bucket", F.explode(buckets)).join(
        salts_df, "bucket"
    )
    rules_df = rules_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    urls_df = urls_df.join(salts_df, "bucket").withColumn(
        "lane", F.pmod(F.xxhash64("page_id", "host", "path"), "lanes")
    )
    partition_key = F.col("lane") * num_buckets + F.col("bucket")
    return urls_df.unionByName(rules_df, allowMissingColumns=True).select(
        partition_key.alias("cell"), "page_id", "host", "path", "verdict"
    )


@dataclass
class _HostRules:
    """The rules for one host, mapping each path prefix to its verdict."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        prefixes = (path[:length] for length in self.lengths)
        return (
            (self.host + prefix, self.verdicts[prefix])
            for prefix in prefixes
            if prefix in self.verdicts
        )


def _classify_sorted_urls(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Classify URLs in one pass. Input must be sorted by ``cell`` and ``key``, with a host's rules before its URLs."""
    host_stack: list[_HostRules] = []
    current_cell = None
    for batch in batches:
        matched_rules, verdicts = [], []
        columns = (
            batch[name].to_pylist()
            for name in ("cell", "key", "host", "path", "verdict")
        )
        for cell, key, host, path, verdict in zip(*columns):
            while host_stack and (
                cell != current_cell or not key.startswith(host_stack[-1].key)
            ):
                host_stack.pop()
            current_cell = cell
            if verdict is not None:
                if not host_stack or host_stack[-1].key != key:
                    host_stack.append(_HostRules(key, host))
                host_stack[-1].add(path, verdict)
                continue
            matches = (
                match
                for host_rules in reversed(host_stack)
                for match in host_rules.fitting(path)
            )
            matched_rule, verdict = max(
                matches, key=lambda match: len(match[0]), default=(None, None)
            )
            matched_rules.append(matched_rule)
            verdicts.append(verdict)
        url_batch = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        url_batch = url_batch.append_column(
            "rule", pa.array(matched_rules, pa.string())
        )
        yield url_batch.append_column("verdict", pa.array(verdicts, pa.string()))
