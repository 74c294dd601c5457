"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The distinct words of a batch lie in one flat symbol array. Each round finds
the best-ranked pair of every word, merges it in all words at once and
compacts the array; a word leaves when none of its pairs is in the vocabulary.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fieldhouse.llm.batches import gather, index_parts, map_slices, offsets, text_bytes

SPACE = "▁"
NO_PAIR = np.int64(1) << 40
#: Spaces with the word that follows, a word at a line's start, or a line end.
SEGMENT = re.compile(rb" +[^ \n]*|[^ \n]+|\n")


class Vocabulary(NamedTuple):
    symbol_of_char: np.ndarray  # code point -> symbol, -1: in no piece
    piece_of_symbol: np.ndarray  # symbol -> piece id, -1: not a piece itself
    pairs: np.ndarray  # sorted left * n_symbols + right
    merged: np.ndarray  # symbol that the pair makes
    rank: np.ndarray  # of the pair, lower merges first, equal scores share one; at -1: no pair
    all_at_once: np.ndarray  # pair may merge wherever it stands in a word
    byte_ids: np.ndarray
    piece_bytes: np.ndarray  # all pieces' texts for decoding, end to end
    piece_starts: np.ndarray
    begin: int
    end: int


@lru_cache(2)
def load(path: str) -> Vocabulary:
    """Read a BPE model with byte fallback; merges must stay within words."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = {model.id_to_piece(i): i for i in range(size)
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    crossing = [p for p in pieces if len(p) > 1 and ("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p))]
    if crossing:
        raise ValueError(f"pieces that cross words are not supported: {crossing[:3]}")
    symbols = list(dict.fromkeys([*pieces, *(c for p in pieces for c in p)]))
    number = {s: i for i, s in enumerate(symbols)}
    n = len(symbols)

    symbol_of_char = np.full(0x110000, -1, np.int64)
    for s, i in number.items():
        if len(s) == 1:
            symbol_of_char[ord(s)] = i
    symbol_of_char[ord(" ")] = number.get(SPACE, -1)
    scores = np.array([model.get_score(i) for i in range(size)])
    _, ranks = np.unique(-scores, return_inverse=True)
    table = sorted((number[p[:k]] * n + number[p[k:]], number[p], int(ranks[i]))
                   for p, i in pieces.items() for k in range(1, len(p)) if p[:k] in number and p[k:] in number)
    pairs, merged, rank = (np.array(x, np.int64) for x in zip(*table))
    # A merge must stand alone if its result can take part in a pair that is no worse.
    soonest = np.full(n, NO_PAIR)
    np.minimum.at(soonest, pairs // n, rank)
    np.minimum.at(soonest, pairs % n, rank)

    texts = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
             else b"" if model.is_control(i) else b" \xe2\x81\x87 " if model.is_unknown(i)
             else model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
    return Vocabulary(
        symbol_of_char, np.array([pieces.get(s, -1) for s in symbols], np.int64), pairs, merged, np.append(rank, NO_PAIR),
        soonest[merged] > rank, np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64),
        np.frombuffer(b"".join(texts), np.uint8), offsets(np.array([len(t) for t in texts])),
        model.bos_id(), model.eos_id())


def encode_words(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words end to end, and the number of ids of each."""
    joined = b"".join(words)
    raw = np.frombuffer(joined, np.uint8)
    heads = offsets((raw & 0xC0) != 0x80)
    chars = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = np.diff(heads[offsets(np.fromiter(map(len, words), np.int64, len(words)))])
    n = len(v.piece_of_symbol)
    symbols = v.symbol_of_char[chars]
    symbols = np.where(symbols < 0, n + chars, symbols)  # n and above: a character in no piece
    word = np.repeat(np.arange(len(words)), lengths)

    def pair_at(i: np.ndarray) -> np.ndarray:
        """Number of the vocabulary's pair that starts at i, or -1."""
        left, right = symbols[i], symbols[i + 1]
        key = np.where((left < n) & (right < n) & (word[i] == word[i + 1]), left * n + right, -1)
        found = np.minimum(np.searchsorted(v.pairs, key), len(v.pairs) - 1)
        return np.where(v.pairs[found] == key, found, -1)

    pair = np.full(len(symbols), -1)
    pair[:-1] = pair_at(np.arange(len(symbols) - 1))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        rank = v.rank[pair]
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.minimum.reduceat(rank, first)
        per_word = np.diff(np.append(first, len(word)))
        best = np.repeat(best, per_word)
        keep = best < NO_PAIR
        done.append((word[~keep], symbols[~keep]))
        spots = np.flatnonzero((rank == best) & keep)
        if not len(spots):
            break
        leftmost = np.append(True, word[spots[1:]] != word[spots[:-1]])
        # In a run of overlapping spots every second one counts, from its first.
        run_start = np.append(True, (spots[1:] != spots[:-1] + 1) | leftmost[1:])
        within = spots - spots[np.maximum.accumulate(np.where(run_start, np.arange(len(spots)), 0))]
        # Equal scores of different pieces and merges that open a better pair go one by one.
        heads = np.flatnonzero(leftmost)
        alone = np.logical_or.reduceat(~v.all_at_once[pair[spots]], heads)
        alone = np.repeat(alone, np.diff(np.append(heads, len(spots))))
        spots = spots[np.where(alone, leftmost, within % 2 == 0)]
        symbols[spots] = v.merged[pair[spots]]
        keep[spots + 1] = False
        spots = (np.cumsum(keep) - 1)[spots]
        symbols, word, pair = symbols[keep], word[keep], pair[keep]
        changed = np.concatenate([spots[spots < len(symbols) - 1], spots[spots > 0] - 1])
        pair[spots] = -1
        pair[changed] = pair_at(changed)

    if not done:
        return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
    word, symbols = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word, kind="stable")
    return _with_bytes(word[order], symbols[order], len(words), v)


def _with_bytes(word: np.ndarray, symbols: np.ndarray, n_words: int, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Symbols to piece ids; a character that is no piece becomes its bytes."""
    n = len(v.piece_of_symbol)
    ids = np.where(symbols < n, v.piece_of_symbol[np.minimum(symbols, n - 1)], -1)
    if (ids < 0).any():
        char_of_symbol = np.zeros(n, np.int64)
        chars = np.flatnonzero(v.symbol_of_char >= 0)
        char_of_symbol[v.symbol_of_char[chars]] = chars
        odd = np.flatnonzero(ids < 0)
        codes = np.where(symbols[odd] >= n, symbols[odd] - n, char_of_symbol[np.minimum(symbols[odd], n - 1)])
        spelled = [chr(c).encode() for c in codes]
        counts = np.ones(len(ids), np.int64)
        counts[odd] = [len(s) for s in spelled]
        word = np.repeat(word, counts)
        is_byte = np.repeat(ids < 0, counts)
        ids = np.repeat(ids, counts)
        ids[is_byte] = v.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return ids, np.bincount(word, minlength=n_words)


def encode(texts: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, each with begin and end, and their starts."""
    mark = SPACE.encode()
    words = index_parts([SEGMENT.findall(b" " + t.replace(mark, b" ")) if t else [] for t in texts])
    ids, counts = encode_words(words.distinct, v)
    firsts = offsets(counts)[:-1]
    # Word number -1 and -2 stand for begin and end.
    ids = np.concatenate([ids, [v.end, v.begin]])
    counts, firsts = np.append(counts, [1, 1]), np.append(firsts, [len(ids) - 2, len(ids) - 1])
    marks = np.empty(2 * len(texts), np.int64)
    marks[0::2], marks[1::2] = -1, -2
    places = np.empty(2 * len(texts), np.int64)
    places[0::2], places[1::2] = words.starts[:-1], words.starts[1:]
    codes = np.insert(words.codes, places, marks)
    lengths = counts[codes]
    starts = offsets(lengths)[words.starts + 2 * np.arange(len(words.starts))]
    return gather(ids, firsts[codes], lengths), starts


def decode(ids: np.ndarray, starts: np.ndarray, v: Vocabulary) -> list[bytes]:
    """Texts of ids lists: pieces end to end without the space put before the
    first; control ids say nothing. Broken UTF-8 is left as it is."""
    sizes = np.diff(v.piece_starts)[ids]
    joined = gather(v.piece_bytes, v.piece_starts[ids], sizes).tobytes()
    ends = offsets(sizes)[starts]
    return [joined[a:b].removeprefix(b" ") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def with_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """Id and ids (array of int, begin and end included) per row.

    A null or empty text gives begin and end alone; repeated rows stay; other
    columns are not read. A character that the vocabulary lacks is spelled in
    bytes. The model file has to be at its path on every executor.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, starts = encode(text_bytes(batch), load(model_path))
        lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
        return pa.RecordBatch.from_arrays([batch.column("id"), lists], ["id", "ids"])

    rows = docs.select(docs[id_column].alias("id"), docs["text"].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_slices(rows, run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def with_texts(encoded: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """Id and text of rows of ids; null ids give an empty text, and U+2581 a space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = load(model_path)
        for batch in batches:
            lists = [x or [] for x in batch.column("ids").to_pylist()]
            starts = offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
            texts = decode(np.array([i for x in lists for i in x], np.int64), starts, v)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([t.decode(errors="replace") for t in texts], pa.string())], ["id", "text"])

    rows = encoded.select(encoded[id_column].alias("id"), "ids")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_column)


def ids_digest(docs: DataFrame, model_path: str, id_column: str = "doc_id") -> DataFrame:
    """Per row the number of ids, the SHA-256 of the ids as little-endian
    unsigned 32-bit integers, and the SHA-256 of the decoded text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        v = load(model_path)
        ids, starts = encode(text_bytes(batch), v)
        raw = ids.astype("<u4").tobytes()
        spans = list(zip(starts[:-1].tolist(), starts[1:].tolist()))
        return pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(np.diff(starts), pa.int64()),
            pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in spans], pa.string()),
            pa.array([hashlib.sha256(t).hexdigest() for t in decode(ids, starts, v)], pa.string()),
        ], ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(docs[id_column].alias("id"), docs["text"].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_slices(rows, run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string") \
        .withColumnRenamed("id", id_column)
