"""Near-duplicate documents by improved consistent weighted sampling.

A text is the weighted set of its five-word runs. The k-th occurrence of a run
is an element of its own, which brings in term frequency; the weight is its
inverse document frequency. Equal samples are as likely as the weighted Jaccard
similarity is high, so documents that agree in a whole band of samples are
compared in full with the hub of their band, and where that leaves several
classes in a band, with every text of another class that shares enough of their
rarest runs. Chains of similar documents make a class.

In the full comparison, weights stop growing at one in COMMON documents. Else each
further copy of a text would make the copies less alike, as what they share gets
more frequent and their few own words do not.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fieldhouse.llm.batches import gather, map_slices, mix, offsets, text_bytes, word_hashes
from fieldhouse.llm.staging import staged, staged_for

SHINGLE = 5
#: When texts are compared, a run in fewer than one in COMMON documents has the full weight.
COMMON = 10
#: At similarity 0.8, one band of 14 agrees with a probability of 0.99996.
BANDS, ROWS = 14, 3
#: Pairs of texts that a task compares, about.
COMPARED_PAIRS = 2_000
#: Nodes of links that a task holds at once.
HELD_NODES = 1_000_000
#: Elements fall into 2 ** COUNTED_BITS groups to tell rare ones from frequent ones.
COUNTED_BITS = 20
#: Elements that a task counts at once, about.
COUNTED_ELEMENTS = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def elements(texts: list[bytes], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Element numbers (32 bits) of all texts, ascending within each, and the
    texts' starts. A text under five words is one run of all its words."""
    hashes, starts = word_hashes(texts)
    counts = np.diff(starts)
    padded = np.append(hashes, np.zeros(size - 1, np.uint64))
    key = np.zeros(len(hashes), np.uint64)
    for i in range(size):
        key += padded[i:i + len(hashes)] * _FACTORS[i]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[starts[i]:starts[i + 1]]
        key[starts[i]] = (own * _FACTORS[:len(own)]).sum() + np.uint64(len(own))
    runs = np.where(counts > 0, np.maximum(counts - size, 0) + 1, 0)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), runs)
    # Runs stand by text and hash; the second and later ones of equal runs are elements of their own.
    key = np.sort(text << np.uint64(44) | mix(gather(key, starts[:-1], runs)) >> np.uint64(20))
    again = np.flatnonzero(key[1:] == key[:-1]) + 1
    found = (key >> np.uint64(44) << np.uint64(32)) | (key & np.uint64((1 << 44) - 1)) >> np.uint64(12)
    if len(again):
        first = np.append(True, np.diff(again) > 1)
        number = np.arange(len(again)) - np.maximum.accumulate(np.where(first, np.arange(len(again)), 0)) + 1
        found[again] = key[again] >> np.uint64(44) << np.uint64(32) | mix(key[again] + number.astype(np.uint64) * _ODD) >> np.uint64(32)
        found.sort()
    found = found[np.append(True, found[1:] != found[:-1])[:len(found)]]
    return found.astype(np.uint32), offsets(np.bincount((found >> np.uint64(32)).astype(np.int64), minlength=len(texts)))


def text_digest(text: str = "text") -> Column:
    """MD5 of the UTF-8 bytes; a null counts as an empty text."""
    return F.unhex(F.md5(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")))


def compact(frame: DataFrame) -> DataFrame:
    """Checkpoint a frame in as many partitions as its rows call for."""
    kept = frame.checkpoint()
    return kept.coalesce(kept.count() // 100_000 + 1)


class Weights(NamedTuple):
    """Common elements, ascending, with their weights; any other has `full`."""

    common: np.ndarray
    values: np.ndarray
    full: float

    def of(self, found: np.ndarray) -> np.ndarray:
        out = np.full(len(found), self.full)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, found), len(self.common) - 1)
            hit = self.common[at] == found
            out[hit] = self.values[at[hit]]
        return out


def common_weights(docs: DataFrame) -> Weights:
    """Weights for comparing texts, from the number of texts that hold each element.

    An element that one in COMMON texts hold is counted exactly, however the
    texts are dealt out. Candidates come first: each batch leaves out what at
    most one in 2 * COMMON of its texts hold, so the rest of a common element's
    count is still half of what it needs. The number of common elements is at
    most COMMON times the mean number of elements of a text.
    """

    def counted(select: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> DataFrame:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            values, n = np.unique(elements(text_bytes(batch))[0], return_counts=True)
            keep = select(values, n, batch.num_rows)
            return pa.RecordBatch.from_arrays([pa.array(values[keep], pa.int64()), pa.array(n[keep], pa.int64())], ["element", "n"])

        return (map_slices(docs.select(F.col("text").cast("string").alias("text")), run, "element long, n long")
                .groupBy("element").agg(F.sum("n").alias("n")))

    n_texts = docs.count()
    likely = np.array([r["element"] for r in counted(lambda values, n, size: n * 2 * COMMON > size)
                       .where(F.col("n") * 2 * COMMON >= n_texts).collect()], np.uint32)
    found = counted(lambda values, n, size: np.isin(values, likely)).where(
        F.col("n") * COMMON >= n_texts).orderBy("element").collect() if len(likely) else []
    return Weights(np.array([r["element"] for r in found], np.uint32),
                   np.log2(1 + n_texts / np.array([r["n"] for r in found], float)), float(np.log2(1 + COMMON)))


def _randomness(size: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20_011)
    return rng.gamma(2, 1, size), rng.gamma(2, 1, size), rng.random(size)


def sample_values(log_weight: np.ndarray | float, r: np.ndarray, c: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """The value whose minimum over a set picks its sample: an element wins as
    often as its share of the set's weight."""
    return (c * np.exp(r * (beta - 1 - np.floor(log_weight / r + beta)))).astype(np.float32)


def band_keys(found: np.ndarray, starts: np.ndarray, weights: Weights) -> np.ndarray:
    """One key per text with elements and band: equal where all samples are.

    An element's random numbers come from a table, at a place that its hash
    gives; the hash also breaks ties and names the element in the sample.
    """
    r, c, beta = _randomness()
    usual = sample_values(np.log(weights.full), r, c, beta).view(np.uint32).astype(np.uint64) << np.uint64(32)
    special = np.flatnonzero(np.isin(found, weights.common))
    own = np.log(weights.of(found[special]))
    heads = starts[:-1][np.diff(starts) > 0]
    keys = np.zeros((len(heads), BANDS), np.uint64)
    for k in range(BANDS * ROWS):
        seed = int(mix(np.array([k + 1], np.uint64))[0])
        x = found * np.uint32(seed & 0xFFFFFFFF | 1) + np.uint32(seed >> 32)
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        x ^= x >> np.uint32(16)
        spot = x >> np.uint32(16)
        value = usual[spot]
        if len(special):
            at = spot[special]
            value[special] = sample_values(own, r[at], c[at], beta[at]).view(np.uint32).astype(np.uint64) << np.uint64(32)
        least = np.minimum.reduceat(value | x, heads)
        band = k // ROWS
        keys[:, band] = mix(keys[:, band] * _ODD + (least & np.uint64(0xFFFFFFFF)) + np.uint64(band + 1))
    return keys.view(np.int64)


def sliced_sets(docs: DataFrame) -> DataFrame:
    """Digest and elements of every text with words, and a number for the slice of texts it came in."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch)
        found, starts = elements(texts)
        full = np.flatnonzero(np.diff(starts) > 0)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(full), uuid.uuid4().int >> 65)), pa.array([hashlib.md5(texts[i]).digest() for i in full], pa.binary()),
             pa.array([found[starts[i]:starts[i + 1]].tobytes() for i in full], pa.binary())], ["slice", "digest", "elements"])

    return map_slices(docs.select(F.col("text").cast("string").alias("text")), run, "slice long, digest binary, elements binary")


def packed(ascending: np.ndarray) -> bytes:
    """Steps between 32-bit numbers, byte by byte: the high bytes are nearly all zero and compress well."""
    return np.diff(ascending, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.uint32)


def frequencies(sets: DataFrame) -> DataFrame:
    """For each slice, its elements that several texts of any slice hold, with the
    exact number of these texts.

    Elements are counted in parts of the range of their numbers. A part has about
    COUNTED_ELEMENTS, however many texts there are.
    """
    parts = (sets.agg(F.sum(F.length("elements"))).first()[0] or 0) // 4 // COUNTED_ELEMENTS + 1
    bounds = np.array([(k << 32) // parts for k in range(parts + 1)])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, raw = batch.column("slice").to_numpy(), batch.column("elements").to_pylist()
            for number in np.unique(numbers):
                values, n = np.unique(np.frombuffer(b"".join(raw[i] for i in np.flatnonzero(numbers == number)), np.uint32), return_counts=True)
                cuts = np.searchsorted(values.astype(np.int64), bounds)
                own = [(part, slice(*ends)) for part, ends in enumerate(zip(cuts[:-1], cuts[1:])) if ends[0] < ends[1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part for part, _ in own], pa.int32()), pa.array([number] * len(own), pa.int64()),
                     pa.array([packed(values[k]) for _, k in own], pa.binary()), pa.array([n[k].astype(np.uint32).tobytes() for _, k in own], pa.binary())],
                    ["part", "slice", "elements", "n"])

    def summed(rows: pa.Table) -> pa.Table:
        held = [unpacked(raw) for raw in rows.column("elements").to_pylist()]
        n = np.frombuffer(b"".join(rows.column("n").to_pylist()), np.uint32)
        _, place = np.unique(np.concatenate(held), return_inverse=True)
        n = np.bincount(place, n).astype(np.uint32)[place]
        totals = np.split(n, np.cumsum([len(x) for x in held])[:-1])
        return pa.table([rows.column("slice"), pa.array([packed(x[k > 1]) for x, k in zip(held, totals)], pa.binary()),
                         pa.array([k[k > 1].tobytes() for k in totals], pa.binary())], ["slice", "elements", "n"])

    return (sets.select("slice", "elements").mapInArrow(dealt, "part int, slice long, elements binary, n binary")
            .groupBy("part").applyInArrow(summed, "slice long, elements binary, n binary"))


def banded(docs: DataFrame, n_texts: int) -> DataFrame:
    """Digest and band key of every different text; exact copies fall together.

    An element weighs its inverse document frequency, from exact counts: each
    slice of texts gets those of its own elements.
    """

    def keys(own: pa.Table, counts: pa.Table) -> pa.Table:
        sets = own.column("elements").to_pylist()
        shared = np.concatenate([np.zeros(0, np.uint32), *map(unpacked, counts.column("elements").to_pylist())])
        shared, first = np.unique(shared, return_index=True)
        n = np.frombuffer(b"".join(counts.column("n").to_pylist()), np.uint32)[first]
        weights = Weights(shared, np.log2(1 + n_texts / n), float(np.log2(1 + n_texts)))
        found = band_keys(np.frombuffer(b"".join(sets), np.uint32), offsets(np.array([len(x) // 4 for x in sets], np.int64)), weights)
        return pa.table([own.column("digest").take(pa.array(np.repeat(np.arange(len(sets)), BANDS))), pa.array(found.ravel())], ["digest", "band"])

    with staged_for(sliced_sets(docs), "text-elements") as sets:
        found = sets.groupBy("slice").cogroup(frequencies(sets).groupBy("slice")).applyInArrow(keys, "digest binary, band long")
        return staged(found.distinct(), "bands")


def with_elements(texts: DataFrame) -> DataFrame:
    """Digest and elements (32-bit numbers end to end) of rows of digest and text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, starts = elements(text_bytes(batch))
        raw, cuts = found.tobytes(), (4 * starts).tolist()
        return pa.RecordBatch.from_arrays(
            [batch.column("digest"), pa.array([raw[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["digest", "elements"])

    return map_slices(texts.select("digest", "text"), run, "digest binary, elements binary")


def similar(pairs: DataFrame, sets: DataFrame, weights: Weights, threshold: float) -> DataFrame:
    """The pairs (a, b) of digests whose weighted Jaccard similarity is high enough."""

    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
                a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
                both = weights.of(np.intersect1d(a, b, assume_unique=True)).sum()
                keep.append(both >= threshold * (weights.of(a).sum() + weights.of(b).sum() - both) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.checkpoint()
    pairs = pairs.repartition(pairs.count() // COMPARED_PAIRS + 1)  # holds where the sets are broadcast
    joined = (pairs.join(sets.select(F.col("digest").alias("a"), F.col("elements").alias("left")), "a")
              .join(sets.select(F.col("digest").alias("b"), F.col("elements").alias("right")), "b"))
    return joined.select("a", "b", "left", "right").mapInArrow(run, "a binary, b binary")


def group_sizes(sets: DataFrame) -> np.ndarray:
    """How many elements of all texts fall into each group of elements."""

    def run(batches):
        total = np.zeros(1 << COUNTED_BITS, np.int64)
        for batch in batches:
            found = np.frombuffer(b"".join(batch.column("elements").to_pylist()), np.uint32)
            total += np.bincount(found >> np.uint32(32 - COUNTED_BITS), minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held])], ["part", "n"])

    found = sets.select("elements").mapInArrow(run, "part long, n long").groupBy("part").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << COUNTED_BITS, np.uint64)
    out[found["part"].to_numpy()] = found["n"].to_numpy()
    return out


def rarest(sets: DataFrame, weights: Weights, threshold: float) -> DataFrame:
    """The first elements of each text, in one order for all texts that begins
    with rare ones: so many that two similar texts have one in common.

    `rest` is the weight of the text from the element on, `total` that of the
    whole text. What similar texts share weighs at least threshold * total, so
    the first element they share has no smaller rest in either.
    """
    sizes = group_sizes(sets)

    def run(batches):
        for batch in batches:
            firsts, rests, totals = [], [], []
            for raw in batch.column("elements").to_pylist():
                found = np.frombuffer(raw, np.uint32)
                order = np.sort(sizes[found >> np.uint32(32 - COUNTED_BITS)] << np.uint64(32) | found)
                found = (order & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                rest = np.cumsum(weights.of(found)[::-1])[::-1]
                n = int((rest >= threshold * rest[0] - 1e-6).sum())
                firsts.append(found[:n])
                rests.append(rest[:n])
                totals.append(np.full(n, rest[0]))
            counts = [len(x) for x in firsts]
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("digest").take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                     pa.array(np.concatenate(firsts), pa.int64()), pa.array(np.concatenate(rests)), pa.array(np.concatenate(totals))],
                    ["digest", "element", "rest", "total"])

    return sets.select("digest", "elements").mapInArrow(run, "digest binary, element long, rest double, total double")


def pairs_between(texts: DataFrame, sets: DataFrame, weights: Weights, threshold: float) -> DataFrame:
    """Pairs (a, b) that include all similar texts of different classes; texts
    has the digest and root of each.

    An element's largest class is only compared with the texts outside it, so
    the members of a large class do not meet each other.
    """
    sizes = texts.groupBy("root").agg(F.count("*").alias("size"))
    first = staged(rarest(sets.join(texts.select("digest"), "digest", "left_semi"), weights, threshold)
                   .join(texts.join(sizes, "root"), "digest"), "rarest-elements")
    mixed = first.groupBy("element").agg(F.max(F.struct("size", "root"))["root"].alias("main"), F.min("root").alias("low"),
                                         F.max("root").alias("high")).where("low != high").select("element", "main")
    first = staged(first.join(mixed, "element").withColumn("main", F.col("root") == F.col("main")).drop("size"), "shared-elements")
    least = threshold / (1 + threshold)
    return (first.where("not main").alias("x").join(first.alias("y"), "element")
            .where((F.col("x.root") != F.col("y.root")) & (F.col("y.main") | (F.col("x.digest") < F.col("y.digest")))
                   & (F.least("x.rest", "y.rest") >= least * (F.col("x.total") + F.col("y.total")) - 1e-6))
            .select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b")).distinct())


def own_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (u, v) that join each component of one partition's links to its
    smallest node; from HELD_NODES nodes on, what is held goes out first."""
    parent: dict[bytes, bytes] = {}

    def root(x: bytes) -> bytes:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def stars() -> pa.RecordBatch:
        below = [x for x, y in parent.items() if x != y]
        return pa.RecordBatch.from_arrays([pa.array(below, pa.binary()), pa.array(map(root, below), pa.binary())], ["u", "v"])

    for batch in batches:
        for u, v in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist()):
            low, high = sorted((root(parent.setdefault(u, u)), root(parent.setdefault(v, v))))
            parent[high] = low
        if len(parent) >= HELD_NODES:
            yield stars()
            parent.clear()
    yield stars()


def connected(links: DataFrame) -> DataFrame:
    """Digest and root (the smallest digest of its component) for links (a, b).

    Each partition first draws its own components as stars. Where stars of
    several partitions meet, every neighbour above a node, then every one not
    above it, is linked to the smallest neighbour, and so on until no node is
    in two stars.
    """
    edges = compact(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    while True:
        edges = edges.mapInArrow(own_stars, "u binary, v binary")
        ends = F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("root")),
                       F.struct(F.col("v").alias("node"), F.lit(None).cast("binary").alias("root")))
        nodes = edges.select(F.inline(ends)).groupBy("node").agg(
            F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.isnull("root")).alias("is_root"))
        nodes = compact(nodes.where("high is not null"))
        if nodes.where("low != high or is_root").isEmpty():
            return nodes.select(F.col("node").alias("digest"), F.col("low").alias("root"))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        above = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))  # neighbours above each node
        large = compact(above.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        edges = compact(small.select(F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                                      F.struct("u", F.col("m").alias("v")))))
                        .where("u != v").distinct())


def linked(docs: DataFrame, rows: DataFrame, weights: Weights, threshold: float) -> DataFrame:
    """Digest and root of every text that is similar to another; rows has the
    documents' id and digest.

    Within a band, all texts are compared with the hub, the text that shares
    most bands with others; this joins large groups of near copies at a cost
    that follows the number of texts. Where it leaves several classes in a
    band, all similar texts of different classes are found.
    """
    bands = banded(docs, rows.count())
    live = bands.join(bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band")
    live = staged(live, "shared-bands")
    degree = live.groupBy("digest").agg(F.sum("size").alias("degree"))
    # One row of each text to compare, so that copies do not travel.
    picked = rows.groupBy("digest").agg(F.min("pick").alias("pick")).join(degree.select("digest"), "digest")
    texts = docs.select("pick", "digest", "text").join(picked, ["digest", "pick"], "left_semi").dropDuplicates(["digest", "pick"])
    texts = staged(with_elements(texts), "compared-texts")
    live = compact(live.join(degree, "digest").select("band", "digest", "degree"))
    hubs = live.groupBy("band").agg(F.max_by("digest", F.struct("degree", "digest")).alias("hub"))
    pairs = live.join(hubs, "band").where("digest != hub").select(F.col("digest").alias("a"), F.col("hub").alias("b")).distinct()
    roots = connected(similar(pairs, texts, weights, threshold))
    joined = compact(live.join(roots, "digest", "left").select("band", "digest", F.coalesce("root", "digest").alias("root")))
    mixed = joined.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    apart = compact(joined.join(mixed, "band", "left_semi").select("digest", "root").distinct())
    if apart.isEmpty():
        return roots
    found = similar(pairs_between(apart, texts, weights, threshold), texts, weights, threshold)
    return connected(found.unionByName(roots.select(F.col("digest").alias("a"), F.col("root").alias("b"))))


def classes(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """Id, digest of the text, class_id (the smallest id in the class) and the
    id and digest of the class's first text, per row.

    Texts without words (null, empty or blank) are like only to equal texts,
    null counting as empty. Case does not count. Repeated rows stay, each with
    its class; a class without any id has a null class_id.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("pick"),
                        F.col("text").cast("string").alias("text"), text_digest().alias("digest"))
    rows = staged(texts.select("id", "pick", "digest"), "text-digests")
    roots = linked(texts, rows, common_weights(texts), threshold)
    rows = rows.join(roots, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    first = rows.groupBy("root").agg(F.min("id").alias("class_id"), F.min(F.struct("id", "digest")).alias("first"))
    return rows.join(first, "root").select(F.col("id").alias(id_column), "digest", "class_id", "first")


def keep_first(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """The documents without all but one row of each class."""
    found = staged(classes(docs, threshold, id_column).groupBy("first").agg(
        F.sum((F.struct(id_column, "digest").eqNullSafe(F.col("first"))).cast("int")).alias("rows")), "first-texts")
    first = found.select(F.col("first.id").alias("_id"), F.col("first.digest").alias("_digest"))
    name = "_" * (max(map(len, docs.columns)) + 1)  # longer than any other
    own = docs.withColumn(name, text_digest())
    kept = own.join(first, (own[name] == first["_digest"]) & own[id_column].eqNullSafe(first["_id"]), "left_semi")
    # Rows that are repeated as a whole are the only ones left to thin out.
    if not found.where("rows > 1").isEmpty():
        kept = kept.dropDuplicates([id_column, name])
    return kept.drop(name)
