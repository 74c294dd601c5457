"""Benchmark items found in training documents.

The benchmark is the index and the training text is the query. Every passage
of every document is scored with BM25 against the items; the sums of block
maxima rule out most blocks of items before any item is scored. What passes
the score is verified by the words it shares with the item's question and
answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from fieldhouse.llm.batches import gather, map_slices, offsets, owners, text_bytes, word_hashes

MARKS = b".,;:!?\"'()[]"
BLOCK = 16
#: Benchmark text held by one index; a larger benchmark is searched in parts.
PART_BYTES = 16 << 20
#: Postings read at once; temporary arrays take some 50 bytes for each.
POSTINGS = 1 << 20
SHINGLE = 5
K1, B = 1.2, 0.75


class Index(NamedTuple):
    """Postings end to end, by term: items with their impact, and blocks of
    items with the largest impact within. Impacts are shares of the score an
    item would give itself, so one threshold serves items of all lengths."""

    terms: dict[bytes, int]
    hashes: np.ndarray  # of the terms, ascending
    numbers: np.ndarray  # of the terms in that order
    starts: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_max: np.ndarray
    ids: list
    questions: list[frozenset]
    answers: list[frozenset]
    longest: int


def plain_words(text: bytes) -> list[bytes]:
    return [w for w in (w.strip(MARKS) for w in text.lower().split()) if w]


def shingles(words: list[bytes]) -> frozenset:
    """Runs of five words; a shorter text is one run."""
    return frozenset(tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))) if words else frozenset()


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the answer is the last sentences of five words or
    more; what leaves a question of under ten words stays whole."""
    for end in reversed([m.end() for m in re.finditer(r"[.!?]\s+(?=\S)", text)]):
        question, answer = text[:end], text[end:]
        if len(answer.split()) >= SHINGLE:
            return (question, answer) if len(question.split()) >= 2 * SHINGLE else (text, "")
    return text, ""


def build_index(rows: list[tuple[object, str]]) -> Index:
    split = [split_item(text) for _, text in rows]
    words = [plain_words(text.encode()) for _, text in rows]
    terms: dict[bytes, int] = {}
    postings = [(terms.setdefault(w, len(terms)), i, ws.count(w)) for i, ws in enumerate(words) for w in sorted(set(ws))]
    term, item, count = np.array(sorted(postings), np.int64).reshape(-1, 3).T
    lengths = np.array([len(w) for w in words], float)
    df = np.bincount(term, minlength=len(terms))
    idf = np.log1p((len(rows) - df + 0.5) / (df + 0.5))
    norm = K1 * (1 - B + B * lengths / lengths.mean())
    impact = idf[term] * count * (K1 + 1) / (count + norm[item])
    impact = impact / np.bincount(item, impact, len(rows))[item]
    n_blocks = -(-len(rows) // BLOCK)
    key, first = np.unique(term * n_blocks + item // BLOCK, return_index=True)
    hashes = word_hashes(list(terms))[0]
    order = np.argsort(hashes)
    return Index(terms, hashes[order], order, offsets(df), item, impact, offsets(np.bincount(key // n_blocks, minlength=len(terms))),
                 key % n_blocks, np.maximum.reduceat(impact, first), [i for i, _ in rows],
                 [shingles(plain_words(q.encode())) for q, _ in split],
                 [frozenset(plain_words(a.encode())) for _, a in split], int(lengths.max()))


def candidates(index: Index, passage: np.ndarray, term: np.ndarray, n: int, threshold: float) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages, items and scores at or above the threshold, for passages given
    as distinct (passage, term) rows in the order of passages."""
    n_blocks = -(-len(index.ids) // BLOCK)
    found = []
    # A range of passages ends where its postings and table cells reach the limit.
    work = np.cumsum(np.bincount(passage, np.diff(index.starts)[term], n) + n_blocks) // POSTINGS
    edges = np.unique([0, *(np.flatnonzero(np.diff(work)) + 1), n]).tolist()
    for low, high in zip(edges, edges[1:]):
        a, b = np.searchsorted(passage, [low, high])
        p, t = passage[a:b] - low, term[a:b]
        sizes = np.diff(index.block_starts)[t]
        cell = np.repeat(p, sizes) * n_blocks + gather(index.blocks, index.block_starts[t], sizes)
        bound = np.bincount(cell, gather(index.block_max, index.block_starts[t], sizes), (high - low) * n_blocks)
        open_cells = bound >= threshold
        live = open_cells.reshape(-1, n_blocks).any(axis=1)[p]
        p, t = p[live], t[live]
        sizes = np.diff(index.starts)[t]
        items = gather(index.items, index.starts[t], sizes)
        cell = np.repeat(p, sizes) * n_blocks + items // BLOCK
        keep = open_cells[cell]
        # Open cells are numbered, so that scores lie in a table of their items alone.
        number, opened = np.cumsum(open_cells) - 1, np.flatnonzero(open_cells)
        score = np.bincount(number[cell[keep]] * BLOCK + items[keep] % BLOCK,
                            gather(index.impacts, index.starts[t], sizes)[keep], len(opened) * BLOCK)
        hit = np.flatnonzero(score >= threshold)
        found.append((opened[hit // BLOCK] // n_blocks + low, opened[hit // BLOCK] % n_blocks * BLOCK + hit % BLOCK, score[hit]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def search(texts: list[bytes], index: Index, threshold: float, overlap: float) -> list[tuple[int, int, float, float, float]]:
    """Text, item, score, question and answer overlap of each item found."""
    hashes, starts = word_hashes(texts, MARKS)
    near = np.minimum(np.searchsorted(index.hashes, hashes), len(index.hashes) - 1)
    known = np.where(index.hashes[near] == hashes, index.numbers[near], -1)
    sizes = np.diff(starts)
    # Passages twice as long as the longest item, half overlapping: each
    # occurrence of an item lies within one passage.
    stride = index.longest + 2
    per_text = np.maximum(1, -(-sizes // stride))
    base = offsets(per_text)
    spot = np.flatnonzero(known >= 0)
    text, term = owners(starts)[spot], known[spot]
    passage = base[text] + (spot - starts[text]) // stride
    also = passage > base[text]  # the word also closes the passage before
    n_terms = len(index.terms)
    rows = np.sort(np.concatenate([passage, passage[also] - 1]) * n_terms + np.concatenate([term, term[also]]))
    rows = rows[np.append(True, rows[1:] != rows[:-1])[:len(rows)]]
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    read: tuple = (None, frozenset(), frozenset())
    split: tuple[int, list[bytes]] = (-1, [])
    for p, item, score in zip(*(x.tolist() for x in candidates(index, rows // n_terms, rows % n_terms, int(base[-1]), threshold))):
        if read[0] != p:
            t = int(np.searchsorted(base, p, "right")) - 1
            if split[0] != t:
                split = (t, texts[t].lower().split())
            start = (p - int(base[t])) * stride
            own = [w for w in (w.strip(MARKS) for w in split[1][start:start + 2 * stride]) if w]
            read = (p, frozenset(own), frozenset(tuple(own[i:i + k]) for k in {min(SHINGLE, len(own))} for i in range(len(own) - k + 1)))
        question, answer = index.questions[item], index.answers[item]
        if question and len(next(iter(question))) < SHINGLE:
            run = next(iter(question))
            asked = float(any(tuple(own[i:i + len(run)]) == run for i in range(len(own))))
        else:
            asked = len(question & read[2]) / max(1, len(question))
        answered = len(answer & read[1]) / len(answer) if answer else 1.0
        if asked >= overlap and answered >= overlap:
            found[t, item] = max(found.get((t, item), (0.0, 0.0, 0.0)), (score, asked, answered))
    return [(*k, *v) for k, v in found.items()]


def benchmark_parts(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Indexes of the benchmark's items, each over about PART_BYTES of text."""
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("text is not null")
    n_parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    for part in range(n_parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(n_parts)) == part).distinct().collect()
        listed = [(r["item_id"], r["text"]) for r in own if plain_words(r["text"].encode())]
        if listed:
            yield benchmark.sparkSession.sparkContext.broadcast(build_index(sorted(listed, key=lambda r: r[1])))


def find_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.8,
               id_column: str = "doc_id") -> DataFrame:
    """One row per document row and benchmark item that it holds: both ids, the
    score and the shares of the question's five-word runs and of the answer's
    words found.

    Case and punctuation around words do not count. Null and empty texts and
    items match nothing; repeated rows are each reported; an empty benchmark
    gives an empty result. Other columns are not read.
    """
    rows = docs.select(docs[id_column].alias("id"), docs["text"].cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("item_id", benchmark.schema["item_id"].dataType),
                           *(T.StructField(n, T.DoubleType()) for n in ("score", "question_overlap", "answer_overlap"))])
    item_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    out = docs.sparkSession.createDataFrame([], schema)
    for index in benchmark_parts(benchmark):
        def run(batch: pa.RecordBatch, index=index) -> pa.RecordBatch:
            found = search(text_bytes(batch), index.value, threshold, overlap)
            text, item, *measures = zip(*found) if found else ((),) * 5
            return pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text, pa.int64())),
                 pa.array([index.value.ids[i] for i in item], item_type),
                 *(pa.array(m, pa.float64()) for m in measures)], schema.names)

        out = out.unionByName(map_slices(rows, run, schema))
    return out.withColumnRenamed("id", id_column)


def without_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """The documents that hold no item of the benchmark, with all their columns."""
    for index in benchmark_parts(benchmark):
        def run(batch: pa.RecordBatch, index=index) -> pa.RecordBatch:
            clean = np.ones(batch.num_rows, bool)
            clean[[found[0] for found in search(text_bytes(batch), index.value, threshold, overlap)]] = False
            return batch.filter(pa.array(clean))

        docs = map_slices(docs, run, docs.schema)
    return docs
