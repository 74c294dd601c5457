"""How far the sources of each language differ in their words.

Each kept term of a language is a row of counts, one per source that has it.
The rows go into frequent-pattern trees, sources in a fixed order, so terms
with equal counts in the first sources share a path. Two sources differ on a
term by what they would differ by if neither had it, plus corrections where one
or both have it. These are added up once per node and ancestor, times the terms
that pass through the node. All sums are of whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldhouse.llm.batches import slices, text_bytes
from fieldhouse.llm.staging import staged

#: Blanks for all ASCII characters but letters, and lower case for A to Z.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Shares are counted in billionths; SMOOTHING is added to each count.
SCALE, SMOOTHING = 1_000_000_000, 5
#: Rows of counts that a task holds before it passes their sums on.
HELD_ROWS = 2_000_000
COUNTS = ["lang", "source", "term"]


def counted_terms(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences (n) and documents (docs) of each term by language and source."""
    texts = pa.array([t.translate(LETTERS) for t in text_bytes(batch)], pa.large_binary()).view(pa.large_string())
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten().dictionary_encode()
    codes, size = words.indices.to_numpy().astype(np.int64), len(words.dictionary) + 1
    text = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(parts.offsets)))
    groups: dict[tuple[str, str], int] = {}
    group = np.array([groups.setdefault(k, len(groups)) for k in
                      zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())], np.int64)
    key, n = np.unique(group[text] * size + codes, return_counts=True)
    held = np.unique(text * size + codes)
    _, docs = np.unique(group[held // size] * size + held % size, return_counts=True)
    langs, sources = (pa.array(x, pa.string()) for x in zip(*groups))
    found = pa.table([langs.take(pa.array(key // size)), sources.take(pa.array(key // size)),
                      words.dictionary.take(pa.array(key % size)).cast(pa.string()), pa.array(n), pa.array(docs)],
                     [*COUNTS, "n", "docs"])
    return found.filter(pc.not_equal(found["term"], ""))


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n and docs, summed up within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for part in slices(batch):
                held.append(counted_terms(part))
                rows += held[-1].num_rows
                if rows >= HELD_ROWS:
                    yield from summed(held)
                    held, rows = [], 0
        if held:
            yield from summed(held)

    def summed(held: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = pa.concat_tables(held).group_by(COUNTS).aggregate([("n", "sum"), ("docs", "sum")])
        return sums.select([*COUNTS, "n_sum", "docs_sum"]).rename_columns([*COUNTS, "n", "docs"]).to_batches(100_000)

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Counts of the terms in at least min_docs documents of their language, with
    the term's count in the whole language and one row of each marked first."""
    dealt = term_counts(docs).repartition("lang", "term")  # serves the sums and the windows
    counts = dealt.groupBy(*COUNTS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return staged(counts.select(*COUNTS, "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("docs"),
                                (F.min("source").over(term) == F.col("source")).alias("first"))
                  .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")


def share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in billionths, at least 1; exact at any size."""
    top = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    under = (total + SMOOTHING * kept).cast("decimal(20,0)")
    return F.call_function("div", top, F.nullif(under, F.lit(0).cast("decimal(20,0)"))) + 1


def pair_corrections(starts: np.ndarray, source: np.ndarray, value: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """For each two sources, what the rows add to the difference that the shares
    of absent terms (zero) would give.

    A row is a list of (source, share), sources ascending; rows are in order, so
    those with a common beginning lie together and are one path of the tree.
    """
    out = np.zeros((len(zero), len(zero)), np.int64)
    lengths, rows = np.diff(starts), np.arange(len(starts) - 1)
    node = np.zeros(len(rows), np.int64)
    for depth in range(int(lengths.max(initial=0))):
        longer = lengths[rows] > depth
        rows, node = rows[longer], node[longer]
        at = starts[rows] + depth
        new = np.ones(len(rows), bool)
        new[1:] = (node[1:] != node[:-1]) | (source[at[1:]] != source[at[:-1]]) | (value[at[1:]] != value[at[:-1]])
        node, first = np.cumsum(new), np.flatnonzero(new)
        terms = np.diff(np.append(first, len(rows)))
        s, p = source[at[first]], value[at[first]]
        np.add.at(out, s, terms[:, None] * (np.abs(p[:, None] - zero) - np.abs(zero[s][:, None] - zero)))
        for above in range(depth):
            spot = starts[rows[first]] + above
            t, q = source[spot], value[spot]
            np.add.at(out, (s, t), terms * (np.abs(p - q) - np.abs(p - zero[t]) - np.abs(zero[s] - q) + np.abs(zero[s] - zero[t])))
    return out + out.T


def tree_sums(rows: DataFrame, zeros: dict[str, np.ndarray]) -> DataFrame:
    """Corrections (lang, a, b, value) of all pairs of sources, from rows (lang,
    nodes) that are in order within each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs.tolist()):
                nodes = batch.column("nodes").filter(pa.array(langs == lang))
                starts = np.append(0, np.cumsum(pc.list_value_length(nodes).to_numpy())).astype(np.int64)
                source, value = (x.to_numpy().astype(np.int64) for x in nodes.flatten().flatten())
                sums[lang] = sums.get(lang, 0) + pair_corrections(starts, source, value, zeros[lang])
        for lang, found in sums.items():
            a, b = np.nonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                              pa.array(found[a, b])], ["lang", "a", "b", "value"])

    return rows.mapInArrow(run, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Per language and source, ranked by value: all other sources of the language
    by how far the shares of the kept terms differ (part `pair`), and the top_terms
    terms that the source has more of than the whole language (part `term`).

    Nulls count as empty strings. A term is a run of letters or non-ASCII
    characters; A to Z count as lower case. Repeated rows count each time. Where
    a language keeps no term, its sources differ by 0. An empty table gives an
    empty result; other columns are not read. The driver holds one row per
    language and source; the result has one for every two of them.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    cells = kept_terms(docs, min_docs)
    totals = {(r["lang"], r["source"]): (r["n"], r["terms"]) for r in
              cells.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count_if("first").alias("terms")).collect()}
    sources: dict[str, list[str]] = {}
    for r in docs.select("lang", "source").distinct().orderBy(F.encode("source", "UTF-8")).collect():
        sources.setdefault(r["lang"], []).append(r["source"])
    listed = []
    for lang, own in sources.items():
        n, terms = zip(*(totals.get((lang, s), (0, 0)) for s in own))
        listed += [(lang, s, i, n[i], sum(n), sum(terms)) for i, s in enumerate(own)]
    groups = spark.createDataFrame(listed, "lang string, source string, number int, total long, lang_total long, kept long") \
        .withColumn("zero", share(F.lit(0).cast("long"), F.col("total"), F.col("kept")))
    zeros: dict[str, list[int]] = {}
    for r in groups.orderBy("lang", "number").collect():
        zeros.setdefault(r["lang"], []).append(r["zero"] or 0)
    shares = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "number", share(F.col("n"), F.col("total"), F.col("kept")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("q"))
    rows = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "p"))).alias("nodes")).select("lang", "nodes")
    # Ranges are told apart by the first nodes alone, so that the driver samples little.
    sums = tree_sums(rows.repartitionByRange("lang", F.slice("nodes", 1, 3)).sortWithinPartitions("lang", "nodes"),
                     {k: np.array(v, np.int64) for k, v in zeros.items()})
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"), F.col("zero").alias("zero_b"))
    pairs = groups.withColumnRenamed("number", "a").join(other, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left")
    value = F.coalesce(F.col("kept") * F.abs(F.col("zero") - F.col("zero_b")), F.lit(0)) + F.coalesce("value", F.lit(0))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, frame: frame.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value")) \
        .withColumn("rank", F.row_number().over(order))
    typical = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return ranked("pair", pairs.select("lang", "source", "item", value.alias("value"))).unionByName(
        ranked("term", typical).where(F.col("rank") <= top_terms))
