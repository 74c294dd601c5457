"""Nested JSON helpers: flatten structs to path-named columns, remove
separators from names, and normalise free text for matching."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of every non-struct field, depth first in schema order.
    Arrays and maps stay whole."""
    paths = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            paths.extend(leaf_paths(field.dataType, path + "."))
        else:
            paths.append(path)
    return paths


def path_column(path: str) -> Column:
    """Reference a nested field by its dotted path, quoting each part."""
    parts = path.split(".")
    col = F.col(f"`{parts[0]}`")
    for part in parts[1:]:
        col = col.getField(part)
    return col


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """One column per leaf of every struct column, named by its path joined
    with ``sep``. A NULL parent gives NULL leaves."""
    cols = [path_column(p).alias(p.replace(".", sep)) for p in leaf_paths(df.schema)]
    return df.select(*cols)


def clean_names(df: DataFrame, remove: str = ".") -> DataFrame:
    """Delete ``remove`` from every column name in one projection.

    Raises when two names become equal, naming both, since the second would
    silently shadow the first.
    """
    seen: dict[str, str] = {}
    for name in df.columns:
        new = name.replace(remove, "")
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {name!r} both become {new!r}")
        seen[new] = name
    return df.toDF(*seen.keys())


def expand_structs(df: DataFrame, structs: list[tuple[str, str]], fields: tuple[str, ...]) -> list[Column]:
    """Columns ``<prefix><field>`` for each ``(struct column, prefix)``.

    Built as plain ``getField`` projections, so names that differ from the
    struct's only by case never collide with it.
    """
    return [
        F.col(struct).getField(field).alias(f"{prefix}{field}")
        for struct, prefix in structs
        for field in fields
    ]


def normalize_text(text: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, trim and lower-case."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.strip().lower()


@F.pandas_udf(T.StringType())
def normalized(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`normalize_text` for name matching (Arrow batches)."""
    return texts.map(normalize_text, na_action="ignore")
