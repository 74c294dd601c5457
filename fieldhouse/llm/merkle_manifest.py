"""Merkle manifest of a dataset: one root that proves every record.

The records of a tree are ranked, and builders each take a run of 2 ** LEVELS
leaves that begins at a multiple of that number. A builder writes nodes to its
log as soon as they are complete, so a node follows its whole subtree and its
position is a sum of subtree sizes. The roots of the runs are the leaves of the
next tier, until one run is left. To prove a record, the positions of its
siblings are computed and read from the logs, tier by tier.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from fieldhouse.llm.staging import staged

LEVELS = 10
#: Characters of a digest; logs are digests end to end.
HEX = 64
#: Records that are sorted in one task.
SORTED_ROWS = 100_000


def record_digest(values: list[Column]) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and its
    text, or as a dash if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts)).cast("binary"), 256)


def joined_digest(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def append_log(leaves: list[str], levels: int) -> list[str]:
    """Nodes of an aligned run in the order in which they are complete. The last
    node of a level is hashed alone if it has no sibling."""
    log, waiting, last = [], [""] * levels, len(leaves) - 1
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            right = i >> level & 1
            if not right and i < last:
                waiting[level] = node
                break
            node = joined_digest(waiting[level], node) if right else joined_digest(node)
            log.append(node)
    return log


def position(level: int, place: int, leaves: int) -> int:
    """Where a node lies in the log of a run: after all that was complete before
    its last leaf, that leaf, and the nodes between the two."""
    last = min(place + 1 << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def siblings(log: str, leaf: int, leaves: int, levels: int) -> list[str]:
    """From a leaf of the run to its root: < or > (the side the sibling is on) and
    the sibling's digest, or a dash for a node without one."""
    out = []
    for level in range(levels):
        other = leaf >> level ^ 1
        if other << level < leaves:
            at = HEX * position(level, other, leaves)
            out.append("<>"[other & 1] + log[at:at + HEX])
        else:
            out.append("-")
    return out


def fold(node: str, path: list[str]) -> str:
    """The root that follows from a leaf and its siblings."""
    for step in path:
        node = joined_digest(step[1:], node) if step[0] == "<" else joined_digest(node, step[1:])
    return node


def tree_levels(nodes: int) -> int:
    """Levels that one run builds in a tier of so many nodes."""
    return min(LEVELS, (nodes - 1).bit_length())


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's place in its tree, in the given order, and the tree's number
    of rows. Rows are sorted over all tasks; equal ones may be dealt apart."""
    spread = rows.withColumn("_tie", F.monotonically_increasing_id())
    keys = ["tree", *order, "_tie"]
    parts = spread.repartitionByRange(rows.count() // SORTED_ROWS + 1, *keys).sortWithinPartitions(*keys)
    # The id counts up within a partition, whose number is in the bits from 33 on.
    parts = staged(parts.drop("_tie").withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)), "sorted-records")
    counts = parts.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = counts.select("tree", "_part", "_first", F.sum("_n").over(tree).alias("nodes"),
                           (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")).alias("_before"))
    return (parts.join(before, ["tree", "_part"])
            .withColumn("place", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_part", "_first", "_before"))


def build(leaves: DataFrame) -> list[DataFrame]:
    """Tiers of runs from leaves (tree, place, nodes, digest): each run's tree, its
    place among the runs of the tree, their number (nodes), its own number of leaves
    and levels, and its log. In the last tier every tree has one run."""

    def run(key: tuple, group: pa.Table) -> pa.Table:
        found = group.sort_by("place")
        nodes = found["nodes"][0].as_py()
        log = append_log(found["digest"].to_pylist(), tree_levels(nodes))
        return pa.table([pa.array([x], t) for x, t in (
            (key[0].as_py(), pa.string()), (key[1].as_py(), pa.int64()), (-(-nodes >> LEVELS), pa.int64()),
            (found.num_rows, pa.int32()), (tree_levels(nodes), pa.int32()), ("".join(log), pa.string()))],
            ["tree", "place", "nodes", "leaves", "levels", "log"])

    tiers = []
    while True:
        tiers.append(staged(leaves.select("tree", "place", "nodes", "digest", F.shiftright("place", LEVELS).alias("run")).groupBy("tree", "run")
                            .applyInArrow(run, "tree string, place long, nodes long, leaves int, levels int, log string"), "merkle-runs"))
        if tiers[-1].where("nodes > 1").isEmpty():
            return tiers
        leaves = tiers[-1].select("tree", "place", "nodes", F.substring("log", -HEX, HEX).alias("digest"))


def roots(tiers: list[DataFrame]) -> DataFrame:
    return tiers[-1].select("tree", F.substring("log", -HEX, HEX).alias("digest"))


def paths_below(runs: DataFrame, above: DataFrame) -> DataFrame:
    """Siblings up to the top of every leaf of the runs, given those of the runs' roots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                own = [siblings(r["log"], i, r["leaves"], r["levels"]) + r["path"] for i in range(r["leaves"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["tree"]] * len(own)), pa.array(range(r["place"] << LEVELS, (r["place"] << LEVELS) + len(own)), pa.int64()),
                     pa.array(own, pa.list_(pa.string()))], ["tree", "place", "path"])

    return runs.join(above, ["tree", "place"]).mapInArrow(run, "tree string, place long, path array<string>")


def paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Siblings from the root of every run of the lowest tier to the top, given
    those (tree, path) of the trees' roots."""
    found = above.select("tree", F.lit(0).cast("long").alias("place"), "path")
    for runs in reversed(tiers[1:]):
        found = paths_below(runs, found)
    return found


def proofs(docs: DataFrame, leaf: Column, given: Column, tree: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """Per row its id, leaf, subroot, root, the digest of its siblings' digests from
    the leaf to the root (proof_sha256), and folded_root and verified: the root that
    follows from the `given` leaf and the siblings, and whether it is the root.

    Rows of each value of the column `tree` make a tree, in the order of their ids;
    the trees' roots, null first and then by their bytes, make the tree on top.
    Rows with equal ids stand in the order of their leaves; repeated rows are leaves
    of their own. An empty table gives an empty result.
    """
    kind = docs.schema[id_column].dataType
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))  # sorts null first
    rows = staged(docs.select(name.alias("tree"), F.col(id_column).alias("id"), leaf.alias("digest"), given.alias("given")), "record-digests")
    rows = staged(ranked(rows, ["id", "digest"]), "ranked-records")
    tiers = build(rows)
    tops = staged(ranked(roots(tiers).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), "subroots")
    top = build(tops)
    above = paths_below(top[0], paths(top, top[0].sparkSession.createDataFrame([("", [])], "tree string, path array<string>"))) \
        .join(tops.select("place", "name", F.col("digest").alias("subroot")), "place") \
        .join(roots(top).select(F.col("digest").alias("root")), F.lit(True))
    runs = tiers[0].join(paths(tiers, above.select(F.col("name").alias("tree"), "path")), ["tree", "place"]) \
        .join(above.select(F.col("name").alias("tree"), "subroot", "root"), "tree").withColumnRenamed("place", "run")

    def prove(records: pa.Table, run: pa.Table) -> pa.Table:
        r = run.to_pylist()[0]
        out = []
        for place, given in zip(records["place"].to_pylist(), records["given"].to_pylist()):
            path = siblings(r["log"], place & (1 << LEVELS) - 1, r["leaves"], r["levels"]) + r["path"]
            folded = fold(given, path)
            out.append((joined_digest(*(x[1:] for x in path)), folded, folded == r["root"]))
        proof, folded, verified = zip(*out)
        same = lambda x: pa.array([x] * len(out), pa.string())
        return pa.table([records["id"], records["digest"], same(r["subroot"]), same(r["root"]), pa.array(proof), pa.array(folded), pa.array(verified)],
                        schema.names)

    schema = T.StructType([T.StructField("id", kind), *(T.StructField(n, T.StringType()) for n in ("leaf", "subroot", "root", "proof_sha256", "folded_root")),
                           T.StructField("verified", T.BooleanType())])
    dealt = rows.withColumn("run", F.shiftright("place", LEVELS))
    return (dealt.groupBy("tree", "run").cogroup(runs.groupBy("tree", "run")).applyInArrow(prove, schema)
            .withColumnRenamed("id", id_column))
