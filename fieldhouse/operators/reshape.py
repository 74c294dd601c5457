"""Generic reshaping operators: latest version per key, conditional pivot,
left-join enrichment, and per-group top-k."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def latest_versions(df: DataFrame, key: str, order_by: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``order_by``.

    Rows that tie on ``(key, order_by)`` must be identical copies, so any of
    them may win. Implemented as one ``max_by`` aggregation carrying only the
    requested columns: partial aggregation collapses copies map-side, so even
    a key holding a large share of all rows never lands whole in one task.
    """
    cols = [c for c in (columns or df.columns) if c != key]
    if order_by not in cols:
        cols.append(order_by)
    row = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(key)
        .agg(F.max_by(row, F.col(order_by)).alias("_latest"))
        .select(key, *[F.col("_latest").getField(c).alias(c) for c in cols])
    )


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    names: Iterable[str],
    aliases: Mapping[str, str] | None = None,
    fill: float | None = 0.0,
) -> DataFrame:
    """Long ``(keys, name, value)`` rows to one wide row per key.

    Each named column holds the maximum value among rows with that exact
    name; ``fill`` replaces a missing or all-NULL cell. Written as one
    aggregation of conditional maxima for a declared name list, so it needs a
    single shuffle and no extra job to discover names; names outside the list
    are ignored.
    """
    aliases = aliases or {}
    aggs = []
    for name in names:
        cell = F.max(F.when(F.col(name_col) == F.lit(name), F.col(value_col)))
        if fill is not None:
            cell = F.coalesce(cell, F.lit(fill))
        aggs.append(cell.alias(aliases.get(name, name)))
    return df.groupBy(*keys).agg(*aggs)


def enrich(base: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Chain left outer equi-joins onto ``base``.

    Each lookup is ``(frame, keys)`` whose key columns already carry the base
    frame's names. Plain equality: NULL keys never match and repeated lookup
    keys multiply base rows. When every lookup joins on the same keys, the
    base side is shuffled once and each lookup once; adaptive execution
    splits skewed key partitions and broadcasts lookups measured small.
    """
    out = base
    for frame, keys in lookups:
        out = out.join(frame, list(keys), "left")
    return out


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def share_of_group(count: Column, group: Sequence[str]) -> Column:
    """``count`` divided by the sum of ``count`` over its group."""
    return count / F.sum(count).over(Window.partitionBy(*group))


def attach_predictions(rows: DataFrame, scores: DataFrame, keys: Sequence[str], prediction: str,
                       fill: float = 0.0) -> DataFrame:
    """Left-join separately stored scores onto ``rows`` by ``keys``; rows
    without a score get ``fill``. Scores should hold one row per key, since
    repeated keys multiply rows like any left join."""
    joined = rows.join(scores.select(*keys, prediction), list(keys), "left")
    return joined.withColumn(prediction, F.coalesce(F.col(prediction), F.lit(fill)))
