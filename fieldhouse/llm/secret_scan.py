"""Secrets in texts, by fixed forms and by how random a string looks.

Assignments, access keys and long hexadecimal numbers have fixed forms. Other
long strings are compared under two character models, one of random strings
and one of ordinary identifiers; a string far likelier under the first is
taken for a secret. All of it is Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Kind, form, group that has to be long, its least length. Matches run from
#: left to right without overlap; the short ones among them are dropped after.
FORMS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: The second and third form with their least lengths.
WITHIN = r"AKIA[A-Z0-9]{14,}|[0-9a-f]{16,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SPANS = "array<struct<start:int,kind:int,stop:int>>"
MASK = "[SECRET]"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number what the numbers before it combine to, 0 for the first.

    Numbers are combined within blocks and then over the blocks, each about the
    square root of all long, since Spark copies an array to add to it.
    """
    def prefixes(block: Column) -> Column:
        return F.aggregate(block, F.array(F.lit(0)), lambda s, x: F.concat(s, F.array(combine(F.element_at(s, -1), x))))

    def of_blocks(all_values: Column) -> Column:
        length = F.greatest(F.ceil(F.sqrt(F.size(all_values))), F.lit(1)).cast("int")
        last = F.floor((F.size(all_values) - 1) / length).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: prefixes(F.slice(all_values, i * length + 1, length)))

    def joined(blocks: Column) -> Column:
        before = prefixes(F.transform(blocks, lambda b: F.element_at(b, -1)))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda block, start: F.transform(
            F.slice(block, F.lit(1), F.size(block) - 1), lambda x: combine(start, x))))

    return _bound(_bound(values, of_blocks), joined)


def _places(text: Column, form: str, kind: int, group: int, wanted: Callable[[Column], Column]) -> Column:
    """Spans of the matches whose group is wanted, from the lengths of the matches
    and of the text between."""
    nothing = F.array().cast(SPANS)
    found = F.zip_with(F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.regexp_extract_all(text, F.lit(form), F.lit(group)),
                       lambda whole, part: F.struct(F.char_length(whole).alias("size"), wanted(part).alias("wanted")))
    matches = F.zip_with(F.transform(F.split(text, form, -1), lambda x: F.char_length(x)), found,
                         lambda gap, match: F.struct(gap.alias("gap"), match["size"].alias("size"), match["wanted"].alias("wanted")))

    def spans(own: Column) -> Column:
        before = _running(F.transform(own, lambda x: x["gap"] + F.coalesce(x["size"], F.lit(0))), lambda a, b: a + b)
        placed = F.zip_with(own, before, lambda x, at: F.struct(
            (at + x["gap"]).alias("start"), F.lit(kind).alias("kind"), (at + x["gap"] + x["size"]).alias("stop"), x["wanted"].alias("wanted")))
        return F.transform(F.filter(placed, lambda x: F.coalesce(x["wanted"], F.lit(False))), lambda x: F.struct(x["start"], x["kind"], x["stop"])).cast(SPANS)

    return F.when(text.rlike(form), _bound(matches, spans)).otherwise(nothing)


WIDTH = len(ALPHABET) + 1


def _pairs(text: Column) -> Column:
    """Numbers of all pairs of neighbouring characters; the text has two or more."""
    place = lambda i: F.instr(F.lit(ALPHABET), text.substr(i, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.char_length(text) - 1), lambda i: place(i) * WIDTH + place(i + 1))


def labelled_samples(docs: DataFrame, max_rows: int = 300, id_column: str = "doc_id") -> DataFrame:
    """Strings with the label `random`: ordinary long words, also in capitals, from at most
    max_rows documents, chosen by a hash of the id, and for each of them random strings
    in hexadecimal, base64 and capitals, made from its hash. What matches a
    fixed form is labelled random too."""
    chosen = (docs.select(F.col(id_column).alias("_id")).where("_id is not null").distinct()
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    own = docs.join(F.broadcast(chosen), docs[id_column] == chosen["_id"], "left_semi")
    words = own.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit("[A-Za-z0-9+/_=-]{8,}"), F.lit(0))).alias("word")).distinct()
    digest = F.sha2("word", 256)
    packed = F.base64(F.unhex(digest))
    known = F.col("word").rlike(WITHIN)
    return words.select(F.explode(F.array(
        F.struct(F.col("word").alias("text"), known.alias("random")),
        F.struct(F.upper("word").alias("text"), known.alias("random")),
        F.struct(F.substring(digest, 1, 24).alias("text"), F.lit(True).alias("random")),
        F.struct(F.substring(packed, 1, 32).alias("text"), F.lit(True).alias("random")),
        F.struct(F.upper(F.regexp_replace(F.substring(packed, 1, 20), "[+/=]", "7")).alias("text"), F.lit(True).alias("random")),
    )).alias("s")).select("s.*")


def learn_ratios(samples: DataFrame) -> list[float]:
    """Per pair of characters, the log of how much likelier the second follows
    the first in random strings than in ordinary ones. Needs columns text and
    random; strings with other characters than ALPHABET are left out."""
    usable = samples.where(F.col("text").rlike(f"^[{ALPHABET}]{{2,}}$"))
    counted = (usable.select("random", F.explode(_pairs(F.col("text"))).alias("pair"))
               .groupBy("random", "pair").count().collect())
    seen = {True: [0.0] * (WIDTH * WIDTH), False: [0.0] * (WIDTH * WIDTH)}
    for r in counted:
        seen[r["random"]][r["pair"]] = r["count"]
    # A character that a model has hardly seen is followed by what is frequent in general.
    logs = {}
    for kind, pairs in seen.items():
        follows = [sum(pairs[second::WIDTH]) + 0.5 for second in range(WIDTH)]
        share = [n / sum(follows[1:]) for n in follows]
        logs[kind] = [math.log((pairs[first * WIDTH + second] + 5 * share[second]) / (sum(pairs[first * WIDTH:(first + 1) * WIDTH]) + 5))
                      for first in range(WIDTH) for second in range(WIDTH)]
    return [a - b for a, b in zip(logs[True], logs[False])]


def find_secrets(docs: DataFrame, ratios: list[float], threshold: float = 12.0) -> DataFrame:
    """The rows with a column `spans`: start, kind (0 assign, 1 access, 2 hex,
    3 random) and stop in characters, in order of start and kind.

    A string counts as random from a summed log ratio of `threshold` on, and
    where no fixed form covers a part of it. A null or empty text has no spans;
    repeated rows stay; a column named spans is replaced.
    The time a text takes grows little faster than its length.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    fixed = [_places(text, form, kind, group, lambda part, least=least: F.char_length(part) >= least)
             for kind, (_, form, group, least) in enumerate(FORMS)]

    def looks_random(own: Column) -> Column:
        # Access keys and hexadecimal numbers lie within one candidate; assignments may go beyond.
        return ~own.rlike(WITHIN) & (F.aggregate(_pairs(own), F.lit(0.0), lambda total, pair: total + F.get(table, pair)) >= threshold)

    found = docs.withColumn("_assigned", fixed[0]).withColumn("_long", _places(text, CANDIDATE, len(FORMS), 0, looks_random))
    free = F.when(F.size("_assigned") == 0, F.col("_long")).otherwise(_bound(_blocks(F.col("_assigned")), lambda blocks: F.filter(
        "_long", lambda x: ~F.exists(blocks, lambda b: (b["start"] < x["stop"]) & (x["start"] < b["stop"]) & F.exists(
            b["spans"], lambda y: (x["start"] < y["stop"]) & (y["start"] < x["stop"]))))))
    return found.withColumn("spans", F.array_sort(F.concat("_assigned", *fixed[1:], free))).drop("_long", "_assigned")


def _blocks(spans: Column) -> Column:
    """Spans in blocks of about the square root of their number, with the extent of each."""
    length = F.greatest(F.ceil(F.sqrt(F.size(spans))), F.lit(1)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size(spans) - 1) / length).cast("int")), lambda i: F.slice(spans, i * length + 1, length))
    return F.transform(cut, lambda b: F.struct(F.element_at(b, 1)["start"].alias("start"), F.element_at(b, -1)["stop"].alias("stop"), b.alias("spans")))


def spelled(spans: Column) -> Column:
    """Spans as kind:start:stop, joined by commas."""
    names = F.array(*(F.lit(k) for k in [*(f[0] for f in FORMS), "random"]))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["stop"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with MASK in place of every span; overlapping spans give one."""
    def cut(letters: Column) -> Column:
        between = lambda start, stop: F.array_join(F.slice(letters, start + 1, F.greatest(stop - start, F.lit(0))), "")
        reached = _running(F.transform(spans, lambda x: x["stop"]), F.greatest)
        pieces = F.zip_with(spans, reached, lambda x, at: F.when(x["start"] >= at, F.concat(between(at, x["start"]), F.lit(MASK))).otherwise(""))
        end = F.array_max(F.transform(spans, lambda x: x["stop"]))
        return F.concat(F.array_join(pieces, ""), between(end, F.size(letters)))

    return F.when(F.size(spans) > 0, _bound(F.split(text, ""), cut)).otherwise(text)
