"""Detect secrets in text using known regex patterns and a classifier for random-looking tokens.

Two character-level Markov chains, one for random strings and one for ordinary identifiers, are trained on labelled
samples. A long token is flagged as a secret if its log-likelihood ratio under the two chains reaches a threshold.
"""

from __future__ import annotations

import random
import re
import string
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.corpus import map_texts, sample_texts


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. A match needs at least ``min_length`` characters in capture group ``value``."""

    kind: str
    regex: str
    value: int
    min_length: int


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 0, 24),
)

# Candidate tokens for the Markov model. Shorter tokens carry too little signal to classify.
TOKEN_PATTERN = SecretPattern("random", r"([A-Za-z0-9+/_-]{16,})={0,2}", 1, 16)
MIN_LOG_RATIO = 10.0
PLACEHOLDER = "[REDACTED]"

# Markov chain states, grouped by character class. The space marks the start and end of a token.
CHARACTER_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
STATES = "".join(CHARACTER_CLASSES)

# Interpolation weight of the class-level transitions, which ensures that no transition has zero probability.
CLASS_SMOOTHING_WEIGHT = 0.3

# Common key alphabets: hexadecimal, base 32, base 36, base 62 and base 64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words commonly found in identifiers in code, configuration and URLs.
NAME_WORDS = """
    abstract account address application archive article authentication backup buffer build cache category client
    column config connection content context controller count create customer data database default delete document
    download element error event exception export factory field file filter format function get group handler header
    http image index input instance interface item json key length library list load manager max message method module
    name network number object option output package page parse path policy product project property provider query
    queue read record request resource response result schema search server service session set size source start
    status storage stream string system table test text thread time timeout type update user util value version view
    window with worker write
""".split()

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
SCAN_TYPE = pa.struct({"spans": pa.list_(SPAN_TYPE), "redacted": pa.string()})


def generate_training_samples(
    documents: DataFrame,
    samples_per_label: int = 10_000,
    sample_rows: int = 1000,
    sample_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic ``sample`` and ``is_random`` rows for :func:`fit_secret_model` when no labelled data exists.

    Produces ``samples_per_label`` random keys from common alphabets and as many identifiers in common naming styles,
    including some plain numbers and runs of one character. Half of the identifier words come from a corpus sample,
    limited by ``sample_rows`` and ``sample_bytes``, so that long words in the corpus's languages are not flagged.
    """
    texts = sample_texts(documents, None, {0: sample_rows}, sample_bytes)[
        "text"
    ].to_pylist()
    corpus_words = re.findall(
        r"(?<![A-Za-z0-9])[A-Za-z]?[a-z]{2,20}(?![A-Za-z0-9])", " ".join(texts)
    )
    rng = random.Random(seed)

    def generate_identifier() -> str:
        if rng.random() < 0.05:
            return rng.choice(STATES[1:]) * rng.randint(8, 24)
        if rng.random() < 0.1:
            return rng.choice(("", "-", "/")).join(
                str(rng.randrange(10**5)) for _ in range(4)
            )
        apply_case = rng.choice((str.lower, str.lower, str.capitalize, str.upper))
        vocabulary = rng.choice((corpus_words or NAME_WORDS, NAME_WORDS))
        parts = [
            apply_case(word) for word in rng.choices(vocabulary, k=rng.randint(2, 4))
        ]
        if rng.random() < 0.2:
            parts.append(str(rng.randrange(10 ** rng.randint(1, 8))))
        return rng.choice(("", "", "_", "-", "/")).join(parts)

    keys = [
        "".join(rng.choices(rng.choice(KEY_ALPHABETS), k=rng.randint(16, 48)))
        for _ in range(samples_per_label)
    ]
    identifiers = [generate_identifier() for _ in range(samples_per_label)]
    labels = [True] * samples_per_label + [False] * samples_per_label
    return documents.sparkSession.createDataFrame(
        pa.table({"sample": keys + identifiers, "is_random": labels})
    )


def fit_secret_model(samples: DataFrame) -> np.ndarray:
    """Return the log-likelihood ratio (random string vs. identifier) of each transition between :data:`STATES`.

    ``samples`` has columns ``sample`` and ``is_random``; rows with a null are ignored. It can be any size, because
    transitions are counted in Spark and only the counts are collected. Characters outside :data:`STATES` end a token.
    """
    tokens = F.concat(
        F.lit(" "),
        F.regexp_replace("sample", f"[^{re.escape(STATES)}]+", " "),
        F.lit(" "),
    )
    bigrams = F.explode(F.regexp_extract_all(tokens, F.lit("(?=(..))"), 1)).alias(
        "pair"
    )
    transitions = samples.filter(F.col("is_random").isNotNull()).select(
        "is_random", bigrams
    )
    counts = np.zeros((2, len(STATES), len(STATES)))
    for is_random, (from_state, to_state), count in (
        transitions.groupBy("is_random", "pair").count().collect()
    ):
        counts[int(is_random), STATES.index(from_state), STATES.index(to_state)] = count
    return np.log(
        _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
    )


def log_ratio(token: str, model: np.ndarray) -> float:
    """Return a token's log-likelihood ratio. Positive values favour a random string over an identifier."""
    state_lookup = bytes.maketrans(STATES.encode(), bytes(range(len(STATES))))
    states = np.frombuffer(f" {token} ".encode().translate(state_lookup), np.uint8)
    return float(model[states[:-1], states[1:]].sum())


def secret_scan(
    text: Column | str, model: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> Column:
    """Scan a whole text and return a struct of secret ``spans`` and the ``redacted`` text (null if there are none).

    Each span holds the ``kind``, ``start`` and exclusive ``end`` of a full match, in code points. Each pattern in
    :data:`SECRET_PATTERNS` yields its leftmost non-overlapping matches, but spans of different kinds may overlap. The
    model adds a ``random`` span for each token that reaches ``min_log_ratio`` and is not fully covered by other spans.
    Spans are sorted by start, then by pattern order with ``random`` last. Null text is treated as empty.
    """
    return map_texts(
        text,
        partial(_scan_texts, model=model, min_log_ratio=min_log_ratio),
        "spans array<struct<kind: string, start: long, end: long>>, redacted string",
    )


def find_secrets(
    documents: DataFrame, model: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from :func:`secret_scan` for each row. Requires no shuffle."""
    return documents.select(
        "doc_id", secret_scan("text", model, min_log_ratio)["spans"].alias("spans")
    )


def redact_secrets(
    documents: DataFrame, model: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return all rows with secrets replaced by :data:`PLACEHOLDER`, merging overlapping spans.

    If an ``n_chars`` column exists, it is updated for redacted rows. All other values, including null texts, are
    unchanged.
    """
    redacted = secret_scan("text", model, min_log_ratio)["redacted"]
    updates = {
        "text": F.coalesce(redacted, "text"),
        "n_chars": F.coalesce(F.length(redacted), "n_chars"),
    }
    return documents.withColumns(
        {name: value for name, value in updates.items() if name in documents.columns}
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate transition probabilities from counts, smoothed with character-class transition probabilities."""
    membership = np.array(
        [[state in characters for characters in CHARACTER_CLASSES] for state in STATES],
        float,
    )
    class_counts = membership.T @ counts @ membership + 1
    class_probs = (
        membership
        @ (
            class_counts
            / class_counts.sum(axis=1, keepdims=True)
            / membership.sum(axis=0)
        )
        @ membership.T
    )
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return (
        1 - CLASS_SMOOTHING_WEIGHT
    ) * char_probs + CLASS_SMOOTHING_WEIGHT * class_probs


def _scan_texts(texts: pa.Array, model: np.ndarray, min_log_ratio: float) -> pa.Array:
    spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for pattern in (*SECRET_PATTERNS, TOKEN_PATTERN):
        # Prefilter with Arrow: few texts match, and it finds them several times faster than Python would.
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.regex)
        )
        for row, text in zip(
            candidate_rows.to_pylist(), texts.take(candidate_rows).to_pylist()
        ):
            raw_matches = re.finditer(pattern.regex, text, re.ASCII)
            matches = [
                match
                for match in raw_matches
                if len(match[pattern.value]) >= pattern.min_length
            ]
            if pattern is TOKEN_PATTERN:
                matches = [
                    match
                    for match in matches
                    if log_ratio(match[pattern.value], model) >= min_log_ratio
                ]
                covered = _coverage_mask(text, spans[row])
                matches = [
                    match
                    for match in matches
                    if not covered[slice(*match.span(pattern.value))].all()
                ]
            spans[row] += [(pattern.kind, *match.span()) for match in matches]
    redacted = [
        _redact(texts[row].as_py(), row_spans) if row_spans else None
        for row, row_spans in enumerate(spans)
    ]
    return pa.array(
        zip(
            (sorted(row_spans, key=lambda span: span[1]) for row_spans in spans),
            redacted,
        ),
        SCAN_TYPE,
    )


def _coverage_mask(text: str, spans: list[tuple[str, int, int]]) -> np.ndarray:
    covered = np.zeros(len(text), bool)
    for _, start, end in spans:
        covered[start:end] = True
    return covered


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    boundaries = [
        0,
        *np.flatnonzero(
            np.diff(_coverage_mask(text, spans), prepend=False, append=False)
        ),
        len(text),
    ]
    return PLACEHOLDER.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
