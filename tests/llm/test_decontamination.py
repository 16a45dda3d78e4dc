"""Compare the prefix-filtered join with a brute-force sliding-window reference."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import pytest

from caseflow.llm.corpus import BROADCAST_BYTES_CONFIG_KEY
from caseflow.llm.decontamination import drop_contaminated, find_overlap
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import settings, values

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def expected_overlap(
    text: str | None, items: list[tuple], min_containment: float
) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        window_size, ngram_size = min(len(item_words), 10), min(len(item_words), 3)
        offsets = range(window_size - ngram_size + 1)
        for window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if item_words
        ):
            for start in range(len(words) - window_size + 1):
                matches = sum(
                    words[start + j : start + j + ngram_size]
                    == window[j : j + ngram_size]
                    for j in offsets
                )
                if matches >= math.ceil(min_containment * len(offsets)):
                    matched_positions.update(range(start, start + window_size))
                    matched_ids.update([] if item_id is None else [str(item_id)])
    return (
        len(words),
        len(matched_positions),
        len(matched_ids),
        tuple(sorted(matched_ids)),
        bool(matched_positions),
    )


@pytest.mark.parametrize(("share", "broadcast_bytes"), [(1.0, 1 << 20), (0.5, 0)])
def test_overlap_report_matches_brute_force(spark, share, broadcast_bytes):
    rng = Random(5)

    def random_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [
        (item_id, random_text(length))
        for item_id, length in zip(range(8, 14), (14, 11, 10, 9, 7, 12))
    ]
    items += [
        (1, "É"),
        (2, "x y"),
        (2, "x y"),
        (3, None),
        (4, "..."),
        (None, "one"),
        (100, items[0][1]),
    ]
    rows = [(doc_id, random_text(rng.randrange(50))) for doc_id in range(80)]
    rows += [
        (80, "é x"),
        (81, "É"),
        (82, "y X-Y"),
        rows[7],
        (None, items[0][1]),
        (None, items[1][1]),
        *EDGE_CASE_ROWS[:5],
    ]
    rows += [(83, "z".join(map(chr, range(300))))]
    with settings(
        spark,
        {
            BROADCAST_BYTES_CONFIG_KEY: str(broadcast_bytes),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        report_df = find_overlap(
            make_documents(spark, rows),
            values(spark, ITEM_SCHEMA, *items),
            min_containment=share,
        ).report()
        actual = Counter(
            (*row[:4], tuple(row.item_ids), row.contaminated)
            for row in report_df.collect()
        )
    assert actual == Counter(
        (row[0], *expected_overlap(row[1], items, share)) for row in rows
    )


def test_drops_ten_word_overlap_at_any_position_but_keeps_nine_word_overlap(spark):
    leaked_words = generate_text(907, 60).split()
    long_text_suffix = " ".join(EDGE_CASE_ROWS[5][1].split()[-10:])
    documents_df = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, " ".join(leaked_words[:9])),
            (2, "Q: " + " - ".join(leaked_words[3:13])),
        ],
    )
    clean_df = drop_contaminated(
        documents_df,
        values(
            spark, ITEM_SCHEMA, (1, " ".join(leaked_words[:15])), (2, long_text_suffix)
        ),
    )
    assert clean_df.dtypes == documents_df.dtypes
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        [1, 900, 901, 902, 903, 904, 906, 907, None, None]
    )
