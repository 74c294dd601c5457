"""Schema discovery for JSON feeds.

Each object is parsed once into a VARIANT; its keys are walked level by
level with ``variant_explode``, counting objects per key path and JSON type.
The counts show which fields each feed really delivers, and the leaf paths
drive the flattening of feeds whose layout is not declared up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import checkpoint_root


def variants(objects: DataFrame, column: str = "obj") -> DataFrame:
    """JSON objects as VARIANT values in a column ``v``. Where an object repeats a
    key, the last value counts; Spark would refuse the object otherwise."""
    objects.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return objects.withColumn("v", F.try_parse_json(column)).drop(column)


def json_type(value_schema) -> F.Column:
    """JSON type name from ``schema_of_variant`` of a value."""
    return (
        F.when(value_schema.startswith("OBJECT"), F.lit("object"))
        .when(value_schema.startswith("ARRAY"), F.lit("array"))
        .when(value_schema == "STRING", F.lit("string"))
        .when(value_schema == "BOOLEAN", F.lit("boolean"))
        .when(value_schema == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _explode_level(spark: SparkSession, frontier: DataFrame, keep: list[str]) -> DataFrame:
    """Children of every object in ``frontier`` (columns ``keep``, ``path``, ``v``)."""
    keep_sql = "".join(f"f.`{c}`, " for c in keep)
    return spark.sql(
        f"""
        SELECT {keep_sql}
               CASE WHEN f.path = '' THEN e.key ELSE concat(f.path, '.', e.key) END AS path,
               e.value AS v
        FROM {{frontier}} AS f, LATERAL variant_explode(f.v) AS e
        """,
        frontier=frontier,
    )


def key_path_counts(spark: SparkSession, objects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Objects per (``keep`` columns, key path, JSON type). ``objects`` holds
    one JSON object per row in VARIANT column ``v``. Objects count as paths
    of their own; arrays are leaves.

    Each level is counted as soon as it is exploded (a small aggregate), and
    only the nested objects that the next level needs are written to the
    shared checkpoint folder, so the data is read once and each deeper
    level is smaller than the one before.
    """
    checkpoint_root(spark)
    keep = list(keep)
    frontier = objects.select(*keep, F.lit("").alias("path"), "v")
    counts = []
    while True:
        children = _explode_level(spark, frontier, keep).withColumn(
            "json_type", json_type(F.schema_of_variant("v")))
        counts.append(children.groupBy(*keep, "path", "json_type").agg(F.count(F.lit(1)).alias("objects")))
        frontier = children.where(F.col("json_type") == "object").select(*keep, "path", "v").checkpoint(eager=True)
        if frontier.isEmpty():
            break
    out = counts[0]
    for level in counts[1:]:
        out = out.unionByName(level)
    return out


def leaf_paths(spark: SparkSession, objects: DataFrame) -> list[str]:
    """Key paths that hold a value other than an object somewhere, or only ever
    null, sorted; only this small list of names reaches the driver."""
    paths = (
        key_path_counts(spark, objects)
        .groupBy("path")
        .agg(F.bool_or(F.col("json_type") == "object").alias("is_object"),
             F.bool_or(~F.col("json_type").isin("object", "null")).alias("is_value"))
        .where("is_value or not is_object")
    )
    return sorted(r["path"] for r in paths.select("path").collect())
