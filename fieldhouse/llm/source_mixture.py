"""Mix sources of text to target weights, in blocks dealt to output shards.

The documents of a source, end to end, are cut into blocks of words. A source's
target makes an exact quota of blocks. A tree splits the quotas among the shards:
at each node a multivariate hypergeometric draw says how much of every source
goes left. Each shard then takes its own run of every source's permuted blocks,
and orders them by a hash. All row work is in SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from fieldhouse.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block, more where the corpus would have over MAX_BLOCKS.
BLOCK_WORDS, MAX_BLOCKS = 256, 300_000_000
#: A source has at least LEAST_SIDE ** 2 blocks if it has four words for each.
LEAST_SIDE = 32


def source_targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float = 3.0) -> dict[str | None, float]:
    """Words to take from each source: shares of all words by weight, but at most
    `most` times the source; what that leaves over goes to the others by weight."""
    out: dict[str | None, float] = {}
    left, free = float(sum(sizes.values())), dict(weights)
    while free:
        unit = left / sum(free.values())
        full = [s for s, w in free.items() if w * unit > most * sizes[s]]
        if not full:
            return out | {s: w * unit for s, w in free.items()}
        for s in full:
            out[s] = most * sizes[s]
            left -= out[s]
            del free[s]
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of every source per shard; sums over shards are the quotas, and
    shards differ by one block for each level of the tree at most."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def placed(rows: DataFrame) -> DataFrame:
    """Add where each row's words begin among those of its source. Running sums
    go over parts of a source and then over the rows of a part; both are about
    the square root of all rows at most."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(math.isqrt(rows.count()) + 1)))
    parts = rows.groupBy("number", "part").agg(F.sum("size").alias("words"))
    before = parts.select("number", "part", (F.sum("words").over(Window.partitionBy("number").orderBy("part")) - F.col("words")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("number", "part").orderBy("row")) - F.col("size")
    return rows.withColumn("within", within).join(before, ["number", "part"]).withColumn("begin", F.col("before") + F.col("within"))


def permuted(frame: DataFrame, seed: int, rounds: int = 4) -> DataFrame:
    """Add `turn`: the place of the block among its source's side * side blocks in
    a random order of the pass. Blocks stand in a square; rows and columns are
    turned in alternation, each by a hash of the other."""
    frame = frame.withColumns({"y": F.expr("block div side"), "x": F.col("block") % F.col("side")})
    for i in range(rounds):
        moved, by = ("x", "y") if i % 2 else ("y", "x")
        shift = F.pmod(F.xxhash64(F.lit(seed + i), "number", "pass", by), F.col("side"))
        frame = frame.withColumn(moved, (F.col(moved) + shift) % F.col("side"))
    return frame.withColumn("turn", F.col("y") * F.col("side") + F.col("x")).drop("x", "y")


def sized_rows(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Row number, id, source, words and a hash of the text of each document, stored."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return staged(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col("source").cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64(text).alias("text_hash")), "sized-documents")


def plan(rows: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]], shards: int, most: float, seed: int) -> DataFrame:
    """One row per source: size, target, blocks and the numbers of its draws at
    which each shard begins. The driver holds one row per source and shard, as
    many as the weights that the caller states."""
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = source_targets(sizes, weigh(names), most)
    block = max(BLOCK_WORDS, sum(sizes.values()) // MAX_BLOCKS)
    side = [max(1, min(LEAST_SIDE, math.isqrt(sizes[s] // 4)), math.isqrt(max(0, sizes[s] - 1) // block) + 1) for s in names]
    quotas = [round(targets[s] * k * k / sizes[s]) if sizes[s] else 0 for s, k in zip(names, side)]
    dealt = split_quotas(np.array(quotas, np.int64), shards, np.random.default_rng(seed)) if names else np.zeros((shards, 0), np.int64)
    begins = (np.cumsum(dealt, axis=0) - dealt).T.tolist()
    return rows.sparkSession.createDataFrame(
        [(s, i, sizes[s], float(targets[s]), side[i], quotas[i], begins[i]) for i, s in enumerate(names)],
        "source string, number int, source_size long, target double, side long, quota long, begins array<long>")


def draw(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """The pieces of documents in the mixture: row, shard, place (their order in the
    shard), and the first word and number of words in the document."""
    known = F.broadcast(sources.withColumnRenamed("source", "_source"))  # one row per stated weight
    own = placed(rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).where("size > 0 and quota > 0"))
    # The first `long` blocks of a source have one word more than the rest.
    own = own.withColumns({"words": F.expr("source_size div (side * side)"), "long": F.expr("source_size % (side * side)")})
    edge = F.col("long") * (F.col("words") + 1)

    def block_of(word: Column) -> Column:
        return F.when(word < edge, F.call_function("div", word, F.col("words") + 1)).otherwise(
            F.col("long") + F.call_function("div", word - edge, F.col("words")))

    blocks = own.withColumn("block", F.explode(F.sequence(block_of(F.col("begin")), block_of(F.col("begin") + F.col("size") - 1))))
    passes = blocks.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(quota - 1) div (side * side)"))))
    number = F.col("pass") * F.col("side") * F.col("side") + F.col("turn")
    drawn = permuted(passes, seed).withColumn("draw", number).where("draw < quota")
    start = F.col("block") * F.col("words") + F.least("block", "long")
    stop = start + F.col("words") + (F.col("block") < F.col("long")).cast("long")
    first = F.greatest(start, "begin") - F.col("begin")
    return drawn.select(
        "row", (F.size(F.filter("begins", lambda b: b <= F.col("draw"))) - 1).alias("shard"),
        F.xxhash64(F.lit(seed), "number", "draw").alias("place"), first.alias("first_word"),
        (F.least(stop - F.col("begin"), "size") - first).alias("words"))


def taken_words(docs: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]], shards: int = 16, most: float = 3.0,
                seed: int = 7, id_column: str = "doc_id") -> DataFrame:
    """Per document its id, size in words, the size and target of its source, and
    how many words the mixture takes, repeats counted; at most `most` times its size,
    rounded up.

    `weigh` gives a weight for each source, listed by code point with null last.
    Null and empty texts have no words and are not taken. Repeated rows are
    documents of their own; an empty table gives an empty result.
    """
    rows = sized_rows(docs, id_column)
    sources = plan(rows, weigh, shards, most, seed)
    taken = draw(rows, sources, seed).groupBy("row").agg(F.sum("words").alias("taken"))
    known = F.broadcast(sources.select(F.col("source").alias("_source"), "source_size", "target"))
    return rows.join(known, F.col("source").eqNullSafe(F.col("_source"))).join(taken, "row", "left").select(
        F.col("id").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, weigh: Callable[[list[str | None]], dict[str | None, float]], shards: int = 16, most: float = 3.0,
                seed: int = 7, id_column: str = "doc_id") -> DataFrame:
    """The mixture itself: shard, place, id and text of each piece, a shard's pieces
    together in one partition and in the order of place. Blanks between words stay."""
    rows = sized_rows(docs, id_column)
    drawn = draw(rows, plan(rows, weigh, shards, most, seed), seed)
    pieces = (drawn.groupBy("row").agg(F.collect_list(F.struct("shard", "place", "first_word", "words")).alias("pieces"))
              .join(rows.select("row", "id", "text_hash"), "row"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col(id_column).alias("_id"), text.alias("text"), F.xxhash64(text).alias("_hash")).dropDuplicates(["_id", "_hash"])
    joined = pieces.join(texts, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))

    def cut(document: Column) -> Column:  # the words are split once for all pieces
        return F.transform(document["pieces"], lambda x: F.struct(x["shard"].alias("shard"), x["place"].alias("place"), F.array_join(
            F.slice(document["words"], (x["first_word"] + 1).cast("int"), x["words"].cast("int")), "").alias("text")))

    found = F.flatten(F.transform(F.array(F.struct(words.alias("words"), "pieces")), cut))
    return (joined.select(F.col("id").alias(id_column), F.inline(found)).select("shard", "place", id_column, "text")
            .repartition(shards, "shard").sortWithinPartitions("shard", "place", id_column))
