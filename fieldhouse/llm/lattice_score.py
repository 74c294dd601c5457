"""Probability of a text under a unigram model of subword pieces.

The pieces are those of an existing vocabulary; their probabilities are
learned from training texts by expectation-maximisation. A word's probability
sums over all its segmentations, by a forward recursion in log space, and a
text is its words followed by an end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

from fieldhouse.llm.batches import gather, map_slices, mix, offsets, split_words, text_bytes, text_of_word
from fieldhouse.llm.staging import staged

SPACE = "▁"
CHUNK_WORDS = 30_000
#: Most frequent words whose counts every task holds; the others are joined.
HELD_WORDS = 200_000
ITERATIONS = 4
INDEX_BITS = 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Hashes of all beginnings of pieces, ascending, with the piece that each
    spells in full or -1. Two more numbers stand for an unknown character and
    the end of a text. `first` has the first place for each value of a hash's
    highest INDEX_BITS bits."""

    hashes: np.ndarray
    piece: np.ndarray
    size: int
    first: np.ndarray
    longest: int  # most hashes that share those bits

    def places(self, value: np.ndarray) -> np.ndarray:
        """Place of the first hash that is not below each value, or the last place."""
        spot = self.first[value >> np.uint64(64 - INDEX_BITS)]
        for _ in range(self.longest):
            spot = np.minimum(spot + (self.hashes[spot] < value), len(self.hashes) - 1)
        return spot


@lru_cache(2)
def load_pieces(path: str) -> Pieces:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    usable = [i for i, text in enumerate(texts) if text == text.lower()
              and not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    chars = np.frombuffer("".join(texts[i] for i in usable).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(texts[i]) for i in usable])
    starts, number = offsets(lengths)[:-1], np.array(usable)
    value, found = np.zeros(len(usable), np.uint64), []
    for step in range(lengths.max()):
        longer = lengths > step
        starts, number, lengths = starts[longer], number[longer], lengths[longer]
        value = mix(value[longer] * _STEP + chars[starts + step])
        found.append((value, np.where(lengths == step + 1, number, -1)))
    value, number = (np.concatenate(x) for x in zip(*found))
    hashes, place = np.unique(value, return_inverse=True)
    piece = np.full(len(hashes), -1)
    np.maximum.at(piece, place, number)  # a whole piece wins over a beginning
    heads = np.arange(1 << INDEX_BITS, dtype=np.uint64) << np.uint64(64 - INDEX_BITS)
    first = np.minimum(np.searchsorted(hashes, heads), len(hashes) - 1)
    return Pieces(hashes, piece, len(texts), first, int(np.diff(first, append=len(hashes)).max()))


class Lattice(NamedTuple):
    """Edges of all words' lattices: nodes from and to, piece and cost of
    spelling; nodes of one word follow each other, its first is in `heads`."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    spelling: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    depth: np.ndarray  # of each node within its word


def lattice(words: list[bytes], pieces: Pieces) -> Lattice:
    joined = "".join(SPACE + w.decode() for w in words)
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter((len(w.decode()) + 1 for w in words), np.int64, len(words))
    starts = offsets(lengths)
    left = np.repeat(starts[1:], lengths) - np.arange(len(chars))  # characters to the word's end
    node = np.arange(len(chars)) + np.repeat(np.arange(len(words)), lengths)  # one node more than characters
    at, value, single = np.arange(len(chars)), np.zeros(len(chars), np.uint64), np.zeros(len(chars), bool)
    found = []
    step = 0
    while len(at):
        value = mix(value * _STEP + chars[at + step])
        step += 1
        spot = pieces.places(value)
        hit = pieces.hashes[spot] == value
        piece = np.where(hit, pieces.piece[spot], -1)
        whole = piece >= 0
        found.append((at[whole], np.full(whole.sum(), step), piece[whole]))
        if step == 1:
            single[at[whole]] = True
        more = hit & (left[at] > step)
        at, value = at[more], value[more]
    odd = np.flatnonzero(~single)
    found.append((odd, np.ones(len(odd), np.int64), np.full(len(odd), pieces.size)))
    at, length, piece = (np.concatenate(x) for x in zip(*found))
    code = chars[at]
    n_bytes = 1 + (code > 0x7F).astype(int) + (code > 0x7FF) + (code > 0xFFFF)
    spelling = np.where(piece == pieces.size, -8 * np.log(2) * n_bytes, 0.0)
    heads = starts[:-1] + np.arange(len(words))
    depth = np.arange(len(chars) + len(words)) - np.repeat(heads, lengths + 1)
    return Lattice(node[at], node[at] + length, piece, spelling, heads, heads + lengths, depth)


def _recursion(source: np.ndarray, target: np.ndarray, weight: np.ndarray, level: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Log sum of all paths' weights to each node, level by level."""
    out = start.copy()
    order = np.argsort(level * len(start) + target)  # by level, then target
    source, target, weight = source[order], target[order], weight[order]
    cuts = np.flatnonzero(np.append(True, np.diff(level[order]) != 0)).tolist() + [len(order)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        value = out[source[a:b]] + weight[a:b]
        first = np.flatnonzero(np.append(True, np.diff(target[a:b]) != 0))
        most = np.maximum.reduceat(value, first)
        shifted = np.exp(value - np.repeat(most, np.diff(np.append(first, b - a))))
        out[target[a:b][first]] = most + np.log(np.add.reduceat(shifted, first))
    return out


def word_scores(words: list[bytes], pieces: Pieces, log_p: np.ndarray) -> np.ndarray:
    """Natural log of the summed probability of each word's segmentations."""
    out = [np.zeros(0)]
    for i in range(0, len(words), CHUNK_WORDS):
        net = lattice(words[i:i + CHUNK_WORDS], pieces)
        start = np.full(len(net.depth), -np.inf)
        start[net.heads] = 0
        forward = _recursion(net.start, net.end, log_p[net.piece] + net.spelling, net.depth[net.end], start)
        out.append(forward[net.tails])
    return np.concatenate(out)


def expected_pieces(words: list[bytes], counts: np.ndarray, pieces: Pieces, log_p: np.ndarray | None) -> np.ndarray:
    """How often each piece is used in words seen so many times; without
    probabilities every place where a piece fits counts."""
    total = np.zeros(pieces.size + 2)
    for i in range(0, len(words), CHUNK_WORDS):
        net = lattice(words[i:i + CHUNK_WORDS], pieces)
        seen = counts[i:i + CHUNK_WORDS]
        word = np.searchsorted(net.heads, net.start, "right") - 1
        if log_p is None:
            share = 1.0
        else:
            weight = log_p[net.piece] + net.spelling
            ends = np.full(len(net.depth), -np.inf)
            ends[net.heads] = 0
            forward = _recursion(net.start, net.end, weight, net.depth[net.end], ends)
            ends = np.full(len(net.depth), -np.inf)
            ends[net.tails] = 0
            backward = _recursion(net.end, net.start, weight, -net.depth[net.start], ends)
            share = np.exp(forward[net.start] + weight + backward[net.end] - forward[net.tails][word])
        total += np.bincount(net.piece, seen[word] * share, len(total))
    return total


def word_counts(docs: DataFrame) -> DataFrame:
    """Lower-case words of all texts with their number."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(text_bytes(batch), lower=True)
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        return pa.RecordBatch.from_arrays([pa.array(words.distinct, pa.binary()), pa.array(counts, pa.int64())], ["word", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"))
    return map_slices(texts, run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_pieces(counts: DataFrame, n_texts: int, model_path: str, iterations: int = ITERATIONS) -> np.ndarray:
    """Log probabilities of the pieces, an unknown character and the end.

    Each step adds up the expected use of pieces over the whole table of
    words; only these sums, one per piece, reach the driver.
    """
    log_p = None
    for _ in range(iterations + 1):
        def run(batches, log_p=log_p):
            pieces = load_pieces(model_path)
            total = np.zeros(pieces.size + 2)
            for batch in batches:
                total += expected_pieces(batch.column("word").to_pylist(), batch.column("n").to_numpy(), pieces, log_p)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "used"])

        found = counts.mapInArrow(run, "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used")).collect()
        total = np.full(load_pieces(model_path).size + 2, 0.1)
        for r in found:
            total[r["piece"]] += r["used"]
        total[-1] += n_texts
        log_p = np.log(total / total.sum())
    return log_p


def with_scores(counts: DataFrame, model_path: str, log_p: np.ndarray) -> DataFrame:
    """Words and counts with each word's score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = word_scores(batch.column("word").to_pylist(), load_pieces(model_path), log_p)
            yield pa.RecordBatch.from_arrays([*batch.select(["word", "n"]).columns, pa.array(scores)], ["word", "n", "score"])

    return counts.mapInArrow(run, "word binary, n long, score double")


def score(docs: DataFrame, training: Column, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """Id, token counts and log10 probabilities of every row's whole text.

    `training` selects the rows learned from. n_tokens counts the words and an
    end; n_known those that the training texts hold; base_score is a word model
    with one added to each count; score is the piece model. A null or empty
    text is an end alone. Repeated rows are scored each. Without training rows
    all pieces are about equally likely.
    """
    spark = docs.sparkSession
    learned = docs.where(training)
    counts = staged(word_counts(learned), "word-counts")
    n_texts = learned.count()
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    all_tokens, distinct_tokens = n_words + n_texts, n_distinct + (n_texts > 0)
    log_p = learn_pieces(counts, n_texts, model_path)
    held = with_scores(counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS), model_path, log_p).collect()
    rarest = min((r["n"] for r in held), default=0)
    shared = spark.sparkContext.broadcast(({bytes(r["word"]): (r["n"], r["score"]) for r in held}, log_p))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, log_p = shared.value
        words = split_words(text_bytes(batch), lower=True)
        n = batch.num_rows
        text = text_of_word(words)
        found = [known.get(w, (0, 0.0)) for w in words.distinct]
        seen = np.fromiter((n for n, _ in found), np.int64, len(found))
        scores = np.fromiter((x for _, x in found), float, len(found))
        new = np.flatnonzero(seen == 0)
        scores[new] = word_scores([words.distinct[i] for i in new], load_pieces(model_path), log_p)
        is_held = seen[words.codes] > 0
        held_sum = np.bincount(text, np.log10(seen + 1.0)[words.codes], n) + np.log10(n_texts + 1)
        held_known = np.bincount(text[is_held], minlength=n) + (n_texts > 0)
        score = (np.bincount(text, scores[words.codes], n) + log_p[-1]) / np.log(10)
        # One row per text, then one per text and word whose count is to be joined.
        size = len(words.distinct) + 1
        pairs, times = np.unique((text * size + words.codes)[~is_held], return_counts=True)
        row = batch.column("row").to_numpy()
        nothing = lambda kind: pa.nulls(len(pairs), kind)
        both = lambda a, b: pa.concat_arrays([a, b])
        own_key = pa.array([b" %d" % r for r in row.tolist()], pa.binary())  # no word holds a space
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([row, row[pairs // size]])),
            both(own_key, pa.array(words.distinct, pa.binary()).take(pa.array(pairs % size))),
            pa.array(np.concatenate([np.zeros(n, np.int64), times])),
            both(batch.column("id"), nothing(batch.column("id").type)),
            both(pa.array(np.diff(words.starts) + 1), nothing(pa.int64())),
            both(pa.array(held_known.astype(np.int64)), nothing(pa.int64())),
            both(pa.array(held_sum), nothing(pa.float64())), both(pa.array(score), nothing(pa.float64())),
        ], ["row", "word", "times", "id", "n_tokens", "held_known", "held_sum", "score"])

    rows = docs.select(docs[id_column].alias("id"), docs["text"].cast("string").alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    kind = rows.schema["id"].dataType.simpleString()
    parts = map_slices(rows, run, f"row long, word binary, times long, id {kind}, n_tokens long, "
                                  "held_known long, held_sum double, score double")
    rare = counts.where(F.col("n") <= rarest)
    summed = parts.join(rare, "word", "left").groupBy("row").agg(
        F.max("id").alias(id_column), F.max("n_tokens").alias("n_tokens"),
        (F.max("held_known") + F.coalesce(F.sum(F.when(F.col("n") > 0, F.col("times"))), F.lit(0))).alias("n_known"),
        (F.max("held_sum") + F.coalesce(F.sum(F.col("times") * F.log10(F.col("n") + 1)), F.lit(0.0))).alias("log_counts"),
        F.max("score").alias("score"))
    return summed.select(
        id_column, "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(all_tokens + distinct_tokens + 1)))).alias("base_score"),
        "score")
