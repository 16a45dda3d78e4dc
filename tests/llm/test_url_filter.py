"""Test the URL filter's range join against hand-computed results and brute-force rule matching."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from caseflow.llm.queries import URL_RULES
from caseflow.llm.url_filter import classify_urls
from tests.llm.corpora import row_counts, with_conflicting_columns
from tests.support import settings, values

PAGE = "page_id long, url string"
RULE = "verdict string, host string, path string"

URL_CASES = {
    "https://WWW.Example.ORG/es/x?q=/en/1": (
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "https://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "https://example.org.net/es/": ("example.org.net", "/es/", None, "allow"),
    "https://example.org?/es/": ("example.org", "", None, "allow"),
    "http://É.com/de/\nx://org/": ("É.com", "/de/\nx://org/", "com/de/", "block"),
    "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_classifies_example_urls(spark):
    rows = [*enumerate(URL_CASES), (None, "://com/fr/"), (None, "://com/fr/")]
    rules_df = values(spark, RULE, *(tuple(rule.values()) for rule in URL_RULES))
    classified_df = classify_urls(
        with_conflicting_columns(values(spark, PAGE, *rows)), rules_df
    )
    assert row_counts(classified_df) == Counter(
        (page_id, *URL_CASES[url]) for page_id, url in rows
    )


def test_nested_and_conflicting_rules_match_brute_force(spark):
    rng = Random(1)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é", "😀"], k=rng.randint(1, 4)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("ab/", k=rng.randint(0, 3)))]
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(60)
    ]
    rules += [("block", *rules[0][1:]), ("allow", *rules[0][1:])]
    urls = [random_host_and_path() for _ in range(1500)]

    def match_longest_rule(host: str, path: str) -> tuple:
        matches = (
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                verdict,
                host_suffix + path_prefix,
            )
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        )
        *_, verdict, rule = max(matches, default=("block", None))
        return rule, verdict

    pages_df = values(
        spark,
        PAGE,
        *(
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ),
    )
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", ""),
        ("maybe", "a", ""),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = row_counts(
            classify_urls(
                pages_df, values(spark, RULE, *rules, *invalid_rules), default="block"
            )
        )
    assert actual == Counter(
        (page_id, *url, *match_longest_rule(*url)) for page_id, url in enumerate(urls)
    )


def test_hot_url_is_distributed_across_partitions(spark):
    pages_df = spark.range(6000).select(
        F.col("id").alias("page_id"), F.lit("http://a.org/x").alias("url")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        classified_df = classify_urls(
            pages_df, values(spark, RULE, ("block", "A.org", None))
        )
        partition_counts = row_counts(
            classified_df.select(F.spark_partition_id(), "verdict")
        )
    assert {verdict for _, verdict in partition_counts} == {"block"} and max(
        partition_counts.values()
    ) < 2000


def test_handles_empty_pages_and_empty_rules(spark):
    assert not row_counts(
        classify_urls(values(spark, PAGE), values(spark, RULE, ("block", "org", "")))
    )
    unmatched_df = classify_urls(
        values(spark, PAGE, (1, "x://org/")), values(spark, RULE)
    )
    assert row_counts(unmatched_df) == {(1, "org", "/", None, "allow"): 1}
