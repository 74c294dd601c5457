"""Landed HTTP responses: usability, the current response per request, and
turning a JSON-array body into one row per object.

A request is ``(season, request_params)``. A response is usable when its
status is 200 and its body is a JSON array (an empty array counts). The
current response of a request is its latest-fetched usable response, ties
going to the larger ``response_id``.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ..config import FEED_OBJECT_DDL, RESPONSE_FEEDS

REQUEST_KEYS = ("season", "request_params")
#: A number put after a body to see whether the parser gets there.
AFTER_BODY = 8_402_719_365_017


def array_length(body: Column) -> Column:
    """Number of elements when the whole of ``body`` is one JSON array, else NULL.

    Malformed or truncated text, text after the array, a second array, a lone
    object, ``null`` and empty text all give NULL, so this doubles as the "is a
    JSON array" test. The parser stops after the first value; so that all of the
    body is read, it also has to parse as the first of two elements.
    """
    whole = F.get_json_object(F.concat(F.lit("["), body, F.lit(f",{AFTER_BODY}]")), "$[1]") == str(AFTER_BODY)
    return F.when(whole, F.json_array_length(body))


def usable(status: Column, body: Column) -> Column:
    return (status == 200) & array_length(body).isNotNull()


def failure_reason(status: Column, body: Column) -> Column:
    """'status' for a non-200 response, 'not_array' for a 200 response whose
    body is not a JSON array, NULL for a usable response."""
    return (
        F.when(status != 200, F.lit("status"))
        .when(array_length(body).isNull(), F.lit("not_array"))
    )


def classify(responses: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when usable) to each landed response."""
    return responses.withColumn("reason", failure_reason(F.col("status"), F.col("body")))


def split_by_status(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable responses, and the rest with their season, status and reason."""
    classified = classify(responses)
    payloads = classified.where(F.col("reason").isNull()).drop("reason")
    failures = classified.where(F.col("reason").isNotNull()).drop("body")
    return payloads, failures


def current_response_ids(responses: DataFrame) -> DataFrame:
    """One row per request that has a usable response: the current one's
    ``response_id``, ``fetched_at`` and number of objects.

    The choice is an aggregation over narrow columns (the body is only
    measured, never carried), so map-side partial aggregation collapses
    re-fetches before the shuffle however often one request was fetched.
    """
    latest = F.max(F.struct("fetched_at", "response_id", "objects")).alias("latest")
    return (
        responses.select(*REQUEST_KEYS, "fetched_at", "response_id", "status",
                         array_length(F.col("body")).alias("objects"))
        # A large response has several rows and is usable if all of them are.
        .groupBy(*REQUEST_KEYS, "fetched_at", "response_id")
        .agg(F.sum("objects").alias("objects"), F.min((F.col("status") == 200) & F.col("objects").isNotNull()).alias("usable"))
        .where("usable")
        .groupBy(*REQUEST_KEYS)
        .agg(latest)
        .select(*REQUEST_KEYS, "latest.response_id", "latest.fetched_at", "latest.objects")
    )


def current_responses(responses: DataFrame) -> DataFrame:
    """The landed rows (body included) of each request's current response.

    Winners are found on narrow columns, then the bodies are picked with a
    semi-join on ``response_id``, which Spark broadcasts where the ids are few.
    """
    return responses.join(current_response_ids(responses).select("response_id"), "response_id", "left_semi")


def objects(current: DataFrame, object_ddl: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per object of each body, one column per declared key.

    ``keep`` lists response columns (for example ``season``) to carry onto
    every object row. Missing keys give NULL; extra keys are ignored. Bare
    numbers under a key declared as text keep their spelling.
    """
    body = F.col("body")
    keys = "|".join(re.findall(r"(\w+) STRING", object_ddl, re.I))
    if keys:  # all keys in one pass over the text
        body = F.regexp_replace(body, rf'("(?:{keys})"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    parsed = F.from_json(body, f"ARRAY<STRUCT<{object_ddl}>>")
    return current.select(*keep, F.inline(parsed))


def object_texts(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per object of each body, the object kept as JSON text
    (``obj``) with its position in the array (``pos``)."""
    parsed = F.from_json(F.col("body"), "ARRAY<STRING>")
    return current.select(*keep, F.posexplode(parsed).alias("pos", "obj"))


def feed_objects(responses: DataFrame, feed: str) -> DataFrame:
    """Rows of a feed as delivered: current responses, parsed by the feed's layout."""
    return objects(current_responses(responses), FEED_OBJECT_DDL[feed])


def union_feeds(frames: dict[str, DataFrame]) -> DataFrame:
    """Stack per-feed frames by column name with a ``feed`` column first."""
    tagged = [df.select(F.lit(feed).alias("feed"), *df.columns) for feed, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def all_feed_responses(read) -> DataFrame:
    """The five response tables stacked, ``read(feed)`` giving each one."""
    return union_feeds({feed: read(feed) for feed in RESPONSE_FEEDS})
