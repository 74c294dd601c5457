"""Conversations as training texts with the parts that count for the loss.

A turn reads <|role|>ROLE<|text|>TEXT<|end|>. Where a role or text holds "<|",
or "<" and "|" around backslashes, one backslash is put in, so no content can
pass for a control string and the original can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from fieldhouse.llm.batches import offsets

CONTROLS = (b"<|role|>", b"<|text|>", b"<|end|>")
TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.cast(pa.large_string()), r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Buffer]:
    """Bytes of all turns end to end in one buffer, where each turn starts, and
    where its text starts and ends."""
    n = len(roles)
    contents = pa.concat_arrays([pa.array([c.decode() for c in CONTROLS], pa.large_string()), escape(roles), escape(texts)])
    source = np.frombuffer(contents.buffers()[2], np.uint8)
    starts = np.frombuffer(contents.buffers()[1], np.int64)[contents.offset:contents.offset + len(contents) + 1]
    # Segments of a turn: control, role, control, text, control.
    segment = np.empty((n, 5), np.int64)
    segment[:, [0, 2, 4]] = [0, 1, 2]
    segment[:, 1], segment[:, 3] = 3 + np.arange(n), 3 + n + np.arange(n)
    segment = segment.ravel()
    lengths = np.diff(starts)[segment]
    places = offsets(lengths)
    buffer = pa.allocate_buffer(int(places[-1]))
    out = np.frombuffer(buffer, np.uint8)
    index = np.repeat(starts[segment] - places[:-1], lengths) + np.arange(places[-1])
    np.take(source, index, out=out) if len(index) else None
    return places[::5], places[3::5], places[4::5], buffer


def format_rows(rows: pa.RecordBatch, loss_role: str) -> pa.RecordBatch:
    """One formatted text per conversation, for rows in order of conversation and turn."""
    turns, text_from, text_to, buffer = assemble(rows.column("role"), rows.column("text"))
    ids = rows.column("conv_id")
    first = np.flatnonzero(np.append(True, _changes(ids)))
    raw = np.frombuffer(buffer, np.uint8)
    chars = offsets((raw & 0xC0) != 0x80)
    texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(turns[first], turns[-1])), buffer)
    scored = np.flatnonzero(pc.fill_null(pc.equal(rows.column("role"), loss_role), False).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, scored, "right") - 1
    base = chars[turns[first]][owner]
    spans = np.stack([chars[text_from[scored]] - base, chars[text_to[scored]] - base], axis=1).ravel()
    per_text = pa.array(2 * offsets(np.bincount(owner, minlength=len(first))), pa.int32())
    return pa.RecordBatch.from_arrays([
        ids.take(pa.array(first)), texts.cast(pa.string()), pa.ListArray.from_arrays(per_text, pa.array(spans, pa.int64())),
    ], ["conv_id", "formatted", "loss_spans"])


def _changes(ids: pa.Array) -> np.ndarray:
    """Whether each row but the first has another id than the row before."""
    same = pc.equal(ids[1:], ids[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
    null = ids.is_null().to_numpy(zero_copy_only=False)
    return ~(same | (null[1:] & null[:-1]))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """conv_id, formatted text and loss_spans (from, to, from, to, ... in
    characters of the formatted text, around the texts of loss_role).

    Turns go by number, then role and text; null roles and texts are empty, and
    all turns with a null conv_id are one conversation. Repeated rows are
    repeated turns. A conversation has to fit in a task's memory, as its text
    is one value. Other columns are not read.
    """
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # rows of a conversation that may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            cuts = np.flatnonzero(_changes(pa.concat_arrays([held[0].column("conv_id")[:1], batch.column("conv_id")])))
            if len(cuts):
                last = int(cuts[-1])
                done = pa.concat_batches([*held[:-1], batch.slice(0, last)])
                held = [batch.slice(last)]
                yield format_rows(done, loss_role)
        if held:
            yield format_rows(pa.concat_batches(held), loss_role)

    kind = rows.schema["conv_id"].dataType.simpleString()
    return dealt.mapInArrow(run, f"conv_id {kind}, formatted string, loss_spans array<long>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def digests(formatted: DataFrame) -> DataFrame:
    """What the formatted texts say when read back: number and digest of the
    turns, length and digest of what counts for the loss."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = read_turns(text)
                loss = "".join(unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2]))
                out.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                            len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(
                    columns, (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())))],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
