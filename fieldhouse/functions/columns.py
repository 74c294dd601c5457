"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

CLOCK_FIELDS = ("minutes", "seconds")


def clock_part(clock: Column, field: str) -> Column:
    """One field of a clock map, NULL unless the map holds every clock key.

    A key that is present with a NULL value still counts as present, so the
    other field keeps its value.
    """
    complete = F.lit(True)
    for key in CLOCK_FIELDS:
        complete = complete & F.map_contains_key(clock, F.lit(key))
    return F.when(complete, F.try_element_at(clock, F.lit(field)))


def split_clocks(df: DataFrame, clocks: tuple[str, ...]) -> list[Column]:
    """``<clock>_minutes`` and ``<clock>_seconds`` for each clock map column."""
    return [
        clock_part(F.col(c), field).alias(f"{c}_{field}")
        for c in clocks
        for field in CLOCK_FIELDS
    ]


def clock_seconds(clock: Column) -> Column:
    """Minutes * 60 + seconds when both keys are present with non-null values."""
    minutes = F.try_element_at(clock, F.lit("minutes"))
    seconds = F.try_element_at(clock, F.lit("seconds"))
    return minutes * 60 + seconds


def clock_complete(clock: Column) -> Column:
    """True when the map exists, holds both keys and neither value is NULL."""
    return clock_seconds(clock).isNotNull()


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio, NULL when either side is NULL or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_columns(ratios: Mapping[str, tuple[str, str]]) -> dict[str, Column]:
    return {name: ratio(F.col(num), F.col(den)) for name, (num, den) in ratios.items()}


def add_ratios(df: DataFrame, ratios: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add every named ratio in one projection."""
    return df.withColumns(ratio_columns(ratios))


def as_float(col: Column) -> Column:
    """32-bit float from text or number; non-numeric text gives NULL."""
    return col.try_cast("float")


def fill_numeric_zero(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Set NULL and NaN to 0 in numeric columns; text columns are left alone."""
    numeric = {
        f.name for f in df.schema.fields
        if f.dataType.typeName() in {"float", "double", "long", "integer", "short", "byte", "decimal"}
    }
    targets = [c for c in (columns or df.columns) if c in numeric]
    return df.na.fill(0, subset=targets) if targets else df
