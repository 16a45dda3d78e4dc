"""Test stupid backoff scores against hand-computed values and a recursive reference implementation."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from caseflow.llm.backoff import backoff_scores
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents
from tests.support import rows_of


def count_ngrams(words: tuple, order: int) -> Counter:
    return Counter(
        words[end - n : end]
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def score(ngram: tuple, counts: Counter) -> float:
    if counts[ngram]:
        return counts[ngram] / counts[ngram[:-1]]
    return 0.4 * score(ngram[1:], counts) if len(ngram) > 1 else 1 / (counts[()] + 1)


def test_matches_hand_computed_scores_with_separate_training_corpus(spark):
    training_df = make_documents(
        spark, [(1, "a b c"), (2, "A b, d."), (3, "c a"), (4, None)]
    )
    scores = rows_of(
        backoff_scores(
            make_documents(spark, [(1, "a b c a d z"), (2, None)]), training_df
        )
    )
    expected = math.log10(
        3 / 8 * 2 / 3 * 1 / 2 * (0.4 * 1 / 2) * (0.16 * 1 / 8) * (0.16 * 1 / 9)
    )
    assert scores == [
        pytest.approx((1, 6, 1, 5, expected, 10 ** (-expected / 6))),
        (2, 0, 0, 0, 0, None),
    ]


@pytest.mark.parametrize(("order", "block_bytes"), [(3, 200), (5, 1 << 20)])
def test_matches_leave_one_out_reference_scores(spark, order, block_bytes):
    rng = Random(6)
    rows = [
        (doc_id, " ".join(rng.choices("aaabbc", k=rng.randrange(40))))
        for doc_id in range(25)
    ] + EDGE_CASE_ROWS
    tokenized_docs = [
        tuple(word.strip(b".") for word in (row[1] or "").lower().encode().split())
        for row in rows
    ]
    counts, expected = Counter(), Counter()
    for words in tokenized_docs:
        counts.update(count_ngrams(words, order))
    for row, words in zip(rows, tokenized_docs):
        counts.subtract(doc_counts := count_ngrams(words, order))
        log10_score = sum(
            math.log10(score(words[max(end - order, 0) : end], counts))
            for end in range(1, len(words) + 1)
        )
        expected[row[0], len(words), round(log10_score, 3)] += 1
        counts.update(doc_counts)
    actual = backoff_scores(
        make_documents(spark, rows), order=order, block_bytes=block_bytes
    ).collect()
    assert (
        Counter((row.doc_id, row.n_words, round(row.log10_score, 3)) for row in actual)
        == expected
    )


def test_handles_corpus_with_only_null_and_blank_text(spark):
    scores = backoff_scores(make_documents(spark, [(1, None), (2, " ")]))
    assert rows_of(scores) == [(doc_id, 0, 0, 0, 0, None) for doc_id in (1, 2)]
