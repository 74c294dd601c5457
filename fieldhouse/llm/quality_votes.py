"""Document quality by weak supervision.

Each rule looks at a document and votes good, bad or abstains. How far each
rule can be trusted is not set by hand: expectation-maximisation estimates it
from how the rules agree over all documents, and a document is kept when the
posterior probability of good quality, given all its votes, is high enough.
No single rule can reject a document, apart from the two hard limits of
``base_failed``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from fieldhouse.llm.batches import Words, map_slices, mix, split_words, text_bytes, text_of_word
from fieldhouse.session import checkpoint_root

SYMBOLS = b"#*$%&|<>"

#: Rule name -> (measure, good from, good to, bad below, bad above). Between
#: the ranges the rule abstains. All measures are counts per word or line.
RULES: dict[str, tuple[str, float, float, float, float]] = {
    "symbols": ("n_symbols / n_words", 0.0, 0.03, -1.0, 0.2),
    "repeated_words": ("n_repeat_words / n_words", 0.0, 0.1, -1.0, 0.3),
    "repeated_lines": ("n_dup_lines / n_lines", 0.0, 0.1, -1.0, 0.3),
    "word_length": ("word_chars / n_words", 3.0, 8.0, 2.0, 12.0),
    "distinct_words": ("n_distinct_words / sqrt(n_words)", 5.0, 1e9, 3.0, 1e9),
    "plain_words": ("n_plain_words / n_words", 0.8, 1.0, 0.6, 2.0),
    "sentences": ("n_sentence_ends / n_words", 0.02, 0.5, 0.005, 0.8),
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_distinct_words", "n_plain_words", "n_sentence_ends"]


def repeated_window_words(words: Words, size: int = 3) -> np.ndarray:
    """Per text, the words covered by a window of `size` words that the text
    holds at least twice; the first occurrence counts too."""
    n_texts, n = len(words.starts) - 1, len(words.codes)
    if n < size:
        return np.zeros(n_texts, np.int64)
    text = text_of_word(words)
    last = n - size + 1
    key = text[:last].astype(np.uint64)
    for i in range(size):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + words.codes[i:i + last].astype(np.uint64))
    inside = np.flatnonzero(text[:last] == text[size - 1:])
    order = inside[np.argsort(key[inside], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(last, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for i in range(size):
        covered[i:i + last] |= twice
    return np.bincount(text[covered], minlength=n_texts)


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those equal to an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines), len(lines) - len(set(lines))


def measure(docs: DataFrame, keep: list[str], text_column: str = "text") -> DataFrame:
    """The columns to keep and the counts named in MEASURES for every row's whole text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch, text_column)
        words = split_words(texts)
        n = len(texts)
        text = text_of_word(words)
        distinct = words.distinct
        chars = np.fromiter((len(w) if w.isascii() else len(w.decode()) for w in distinct), np.int64, len(distinct))
        plain = np.fromiter((w.rstrip(b".,;:!?").decode().isalpha() for w in distinct), np.int64, len(distinct))
        ends = np.fromiter((w.endswith((b".", b"!", b"?")) for w in distinct), np.int64, len(distinct))
        pairs = np.unique(text * (len(distinct) + 1) + words.codes)
        lines = np.array([_lines(t) for t in texts], np.int64).reshape(n, 2)
        per_text = lambda x: np.bincount(text, weights=x[words.codes], minlength=n).astype(np.int64)
        columns = [np.diff(words.starts), per_text(chars),
                   np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts]), lines[:, 1],
                   repeated_window_words(words), lines[:, 0],
                   np.bincount(pairs // (len(distinct) + 1), minlength=n), per_text(plain), per_text(ends)]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keep), *(pa.array(c, pa.int64()) for c in columns)], [*keep, *MEASURES])

    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(m, T.LongType()) for m in MEASURES])
    return map_slices(docs.select(*dict.fromkeys([*keep, text_column])), run, schema, text_column)


def vote(rule: str) -> Column:
    """2: good, 0: bad, 1: abstains, also where the measure has no value."""
    what, good_from, good_to, bad_below, bad_above = RULES[rule]
    top, under = what.split(" / ")
    value = F.try_divide(F.expr(top).cast("double"), F.expr(under).cast("double"))
    return (F.when(value.between(good_from, good_to), 2)
            .when((value < bad_below) | (value > bad_above), 0).otherwise(1))


def fit_votes(counts: dict[tuple[int, ...], int], iterations: int = 200) -> dict[tuple[int, ...], float]:
    """Posterior probability of good quality per combination of votes.

    Two hidden classes, votes independent within a class. The fit starts from the
    majority of the votes, from documents without a bad vote, and from each rule
    alone, and the likeliest outcome counts: where bad documents are few, a single
    start can end with all documents in one class. Every rule stays at least as
    likely to vote good on good documents as on bad ones, so the classes cannot
    change places.
    """
    patterns = np.array(sorted(counts), np.int64).reshape(len(counts), -1)
    weight = np.array([counts[tuple(p)] for p in patterns.tolist()], float)
    balance = np.column_stack([(patterns - 1).sum(axis=1), np.where((patterns == 0).any(axis=1), -1, 1), patterns - 1])
    fits = [_maximise(patterns, weight, 1 / (1 + np.exp(-2.0 * start)), iterations) for start in balance.T]
    _, good = max(fits, key=lambda fit: fit[0])
    return dict(zip(map(tuple, patterns.tolist()), good.tolist()))


def _maximise(patterns: np.ndarray, weight: np.ndarray, good: np.ndarray, iterations: int) -> tuple[float, np.ndarray]:
    """Log likelihood and posteriors after expectation-maximisation from `good`."""
    rules = range(patterns.shape[1])
    for _ in range(iterations):
        share = []
        for p in (good, 1 - good):
            mass = weight * p
            votes = np.array([[mass[patterns[:, r] == v].sum() for v in range(3)] for r in rules])
            share.append((votes + 1) / (votes.sum(axis=1, keepdims=True) + 3))
        ratio = np.log(share[0]) - np.log(share[1])
        ratio[:, 2] = np.maximum(ratio[:, 2], 0)
        ratio[:, 0] = np.minimum(ratio[:, 0], 0)
        ratio[:, 1] = 0  # an abstention says nothing
        prior = (weight @ good + 1) / (weight.sum() + 2)
        odds = math.log(prior / (1 - prior)) + sum(ratio[r, patterns[:, r]] for r in rules)
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        moved, good = np.abs(new - good).max(), new
        if moved < 1e-6:
            break
    of_class = [sum(np.log(s[r, patterns[:, r]]) for r in rules) for s in share]
    # The smoothing counts as evidence too, so that a class of hardly any documents does not win.
    evidence = sum(np.log(s).sum() for s in share) + math.log(prior) + math.log(1 - prior)
    return float(weight @ np.logaddexp(math.log(prior) + of_class[0], math.log(1 - prior) + of_class[1]) + evidence), good


def failed_limits(min_words: int, max_repeat_percent: int) -> Column:
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def with_votes(measured: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add base_failed (a hard limit is broken) and the votes of all rules."""
    return (measured.withColumn("base_failed", failed_limits(min_words, max_repeat_percent))
            .withColumn("votes", F.concat(*(vote(r).cast("string") for r in RULES))))


def with_verdicts(voted: DataFrame, weighed: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add quality and kept, with the rules weighed on the rows of `weighed`
    that are within the hard limits. Only the counts of vote combinations, at
    most 3 to the number of rules, reach the driver."""
    counted = weighed.where("not base_failed").groupBy("votes").count().collect()
    posterior = fit_votes({tuple(map(int, r["votes"])): r["count"] for r in counted}) if counted else {}
    known = voted.sparkSession.createDataFrame(
        [("".join(map(str, k)), p) for k, p in posterior.items()], "votes string, quality double")
    return (voted.join(F.broadcast(known), "votes", "left")
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def judge(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Measures, base_failed, quality (posterior probability) and kept per row.

    quality is null where a failed document's votes occur in none within the
    hard limits. A null or empty text has no words and fails. Repeated rows get
    equal verdicts; an empty table gives an empty result; other columns are not
    read.
    """
    checkpoint_root(docs.sparkSession)
    voted = with_votes(measure(docs, [id_column])).checkpoint()
    return with_verdicts(voted, voted)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that judge() keeps, with all their columns."""
    text = f"c{docs.columns.index('text')}"
    rows = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # no name can clash with a measure
    judged = with_verdicts(with_votes(measure(rows, rows.columns, text)), with_votes(measure(rows, [], text)))
    return judged.where("kept").select(*rows.columns).toDF(*docs.columns)
