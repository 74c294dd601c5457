"""Toxicity scores from a weighted lexicon found by Aho-Corasick.

Texts are folded first, so that look-alike letters and digits standing for
letters do not hide a term. The lexicon (words and word beginnings with their
log odds), the phrases excepted from it and the scale of the score are learned
from labelled documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fieldhouse.llm.batches import map_slices, mix

#: Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁкмтвнαεοικνρτυχ", "aeopcyxijsdkmtbhaeoiknptux"))

#: Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 20_000
PREFIXES = range(4, 8)


class _Folding(dict):
    """Translation table that fills itself: lower case, look-alikes and
    full-width forms become plain letters, anything but letters a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code - 0xFEE0 if 0xFF01 <= code <= 0xFF5E else code).lower()
        char = "".join(LOOKALIKES.get(c, c) for c in char)
        self[code] = folded = char if char.isalpha() else SUBSTITUTES.get(char, " ")
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """Words in plain letters, one space before and after each. A sign at a
    word's end is punctuation; within a word it stands for its letter."""
    words = (w.rstrip("!$@") for w in text.translate({0: " "}).split())
    return f" {' '.join(' '.join(words).translate(_FOLDING).split())} "


class Lexicon(NamedTuple):
    terms: dict[str, float]  # begins with a space: matches where a word begins
    exceptions: tuple[str, ...]  # phrases within which no term counts
    slope: float
    offset: float


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in PREFIXES if len(w) >= k}


def _family(folded: str) -> int:
    """A number that near copies mostly share: the smallest hash of five words."""
    words = np.array([hash_word(w) for w in folded.split()], np.uint64)
    n = max(1, len(words) - 4)
    key = np.zeros(n, np.uint64)
    for i in range(min(5, len(words))):
        key = mix(key + words[i:i + n])
    return int(key.min() >> np.uint64(1))


def hash_word(word: str) -> int:
    value = 0
    for b in word.encode():
        value = (value * 1_000_003 + b + 1) & 0xFFFFFFFFFFFFFFFF
    return value


def _with_family(docs: DataFrame) -> DataFrame:
    """Add the family of each text, a number that near copies mostly share."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        families = pa.array([_family(fold(text or "")) for text in batch.column("text").to_pylist()], pa.int64())
        return pa.RecordBatch.from_arrays([*batch.columns, families], [*batch.schema.names, "family"])

    return map_slices(docs, run, StructType([*docs.schema.fields, StructField("family", LongType())]))


def _found_terms(docs: DataFrame, wanted: set[str] | None) -> DataFrame:
    """Per term the families of documents that hold it (any term, or those wanted)."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = []
        for text in batch.column("text").to_pylist():
            found = _terms(fold(text or ""))
            terms.append(list(found if wanted is None else found & wanted))
        return pa.RecordBatch.from_arrays([batch.column("family"), pa.array(terms, pa.list_(pa.string()))],
                                          ["family", "terms"])

    found = map_slices(docs.select("family", "text"), run, "family long, terms array<string>")
    return (found.select("family", F.explode("terms").alias("term"))
            .groupBy("term").agg(F.count_distinct("family").alias("families")))


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "toxic",
          max_rows: int = TRAINING_ROWS, min_weight: float = 3.0) -> Lexicon:
    """Learn from at most max_rows labelled documents, chosen by a hash of the id.

    Near copies count as one text, for terms and for totals. A term must occur
    in one in a hundred toxic texts (three at least). Without toxic labels the lexicon is
    empty and every score is 0.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(F.col(id_column).alias("_id")).agg(F.max(label).alias("_toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    sample = _with_family(docs.select(F.col(id_column).alias("_id"), F.col("text").cast("string").alias("text"))
                          .join(F.broadcast(chosen), "_id")).checkpoint()
    sizes = {r["_toxic"]: r["n"] for r in sample.groupBy("_toxic").agg(F.count_distinct("family").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    toxic, clean = sample.where("_toxic = 1"), sample.where("_toxic = 0")
    support = max(3, n_toxic // 100)
    hits = {r["term"]: r["families"] for r in
            _found_terms(toxic, None).where(F.col("families") >= support).collect()}
    misses = {r["term"]: r["families"] for r in _found_terms(clean, set(hits)).collect()} if hits else {}
    weights = {t: math.log((n + 0.5) / (n_toxic + 1)) - math.log((misses.get(t, 0) + 0.5) / (n_clean + 1))
               for t, n in hits.items()}
    terms: dict[str, float] = {}
    covered: set[str] = set()  # beginnings of chosen terms
    for t in sorted(weights, key=lambda t: (-weights[t], len(t), t)):
        if weights[t] >= min_weight and t not in covered and not any(t[:k] in terms for k in range(2, len(t))):
            terms[t] = weights[t]
            covered |= {t[:k] for k in range(2, len(t))}
    exceptions = _learn_exceptions(sample, terms)
    slope, offset = _calibrate(sample, Lexicon(terms, exceptions, 1.0, 0.0))
    return Lexicon(terms, exceptions, slope, offset)


def _learn_exceptions(sample: DataFrame, terms: dict[str, float]) -> tuple[str, ...]:
    """Two-word phrases with a term that at least three clean texts hold and
    hardly any toxic one."""
    finder = _automaton(terms)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        phrases = []
        for text in batch.column("text").to_pylist():
            folded, found = fold(text or ""), set()
            for start, end in _matches(finder, folded):
                word_end = folded.index(" ", start + 1)
                after = folded.find(" ", word_end + 1)
                before = folded.rfind(" ", 0, start)
                found |= {folded[start:after + 1]} if after > 0 else set()
                found |= {folded[before:word_end + 1]} if before >= 0 else set()
            phrases.append(list(found))
        return pa.RecordBatch.from_arrays([batch.column("_toxic"), pa.array(phrases, pa.list_(pa.string()))],
                                          ["toxic", "phrases"])

    if not terms:
        return ()
    rows = sample.select(F.col("_toxic").cast("int").alias("_toxic"), "text")
    counted = (map_slices(rows, run, "toxic int, phrases array<string>")
               .select("toxic", F.explode("phrases").alias("phrase")).groupBy("phrase")
               .agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic"))
               .where("clean >= 3 and clean > 9 * toxic"))
    return tuple(sorted(r["phrase"] for r in counted.collect()))


def _automaton(entries: Iterable[str]) -> ahocorasick.Automaton:
    out = ahocorasick.Automaton()
    for e in entries:
        out.add_word(e, e)
    if len(out):
        out.make_automaton()
    return out


def _matches(finder: ahocorasick.Automaton, folded: str) -> list[tuple[int, int]]:
    return [(end + 1 - len(t), end + 1) for end, t in finder.iter(folded)] if len(finder) else []


def density(texts: list[str | None], lexicon: Lexicon) -> np.ndarray:
    """Sum of the weights of all matches outside exceptions for the length of
    each text; short texts count as a little longer than they are."""
    finder, excepted = _automaton(lexicon.terms), _automaton(lexicon.exceptions)
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        folded = fold(text or "")
        found = _matches(finder, folded)
        if found:
            free = _matches(excepted, folded)
            total = sum(lexicon.terms[folded[a:b]] for a, b in found if not any(x <= a and b <= y for x, y in free))
            out[i] = math.log1p(100 * total / (folded.count(" ") + 20))
    return out


def _calibrate(sample: DataFrame, lexicon: Lexicon) -> tuple[float, float]:
    """Logistic curve from density to the probability of the label, by Newton
    steps with a weak pull to zero; at most the training rows reach the driver."""
    rows = sample.select(F.col("_toxic").cast("double").alias("_toxic"), "text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column("_toxic"), pa.array(density(batch.column("text").to_pylist(), lexicon))], ["y", "x"])

    found = map_slices(rows, run, "y double, x double").toPandas()
    if not lexicon.terms or not len(found):
        return 0.0, -50.0
    x = np.stack([found["x"].to_numpy(), np.ones(len(found))], axis=1)
    y, b = found["y"].to_numpy(), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * b)
        b += step
        if np.abs(step).max() < 1e-8:
            break
    return float(b[0]), float(b[1])


def score(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", threshold: float = 0.7) -> DataFrame:
    """Id, score from 0 to 1 and predicted (score >= threshold) per row.

    A null or empty text has no match and gets the score of a clean text.
    Repeated rows stay; no column but the text is looked at.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = density(batch.column("text").to_pylist(), lexicon)
        scores = 1 / (1 + np.exp(-np.clip(lexicon.slope * x + lexicon.offset, -50, 50)))
        return pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    rows = docs.select(docs[id_column].alias("id"), docs["text"].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (map_slices(rows, run, f"id {kind}, score double").withColumnRenamed("id", id_column)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
