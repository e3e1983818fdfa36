"""Mixing sources to target weights by pivotal rounding of copy numbers.

Every document of a source should appear ``target / source size`` times. The
whole part of that number is certain; the fraction is rounded so that the
source's words stay at their target: two documents exchange words, in a random
direction, until one of them has a whole number of copies, and the other goes
on to meet the next one. Groups of documents settle this way at the same time,
and what remains of each group, one document, meets the others a level higher,
until one document per source is left and is rounded to the nearest copy. It can
be a large one; a few smaller documents then gain or lose a copy to make up for it.
The random directions are hashes of the documents, so reruns agree.

Everything is built-in column expressions. A null text has size 0; a null
source is a source of its own; repeated rows are documents of their own; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpile.functions.sizing import broadcast_if_small
from stockpile.llm.storage import saved

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
GROUP = 64
CHOICES = 8  # documents per source, doubling of size and direction that may make up for the last rounding
_UNIT = 1 << 30
_WHOLE = 1e-9  # fractions this close to 0 or 1 are whole


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, ... and share all
    words by weight, except that none gets more than ``MOST_COPIES`` times its
    own size. The share per unit of weight is the level at which the sources
    that stay below that cap take up all that the capped ones leave.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place - 1) % len(WEIGHTS) + 1))
    cap = F.col("source_size") * MOST_COPIES
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    words = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    share = F.max("share").over(everything)
    return weighted.withColumn("share", words / weights).select(
        "source", "source_size", "n_documents", F.least(cap.cast("double"), share * F.col("weight")).alias("target")
    )


def _settle(open_one: Column, other: Column, level: int) -> tuple[Column, Column]:
    """Both documents after the exchange of words that makes at least one of their fractions whole."""
    a, b, p, q = open_one["size"], other["size"], open_one["fraction"], other["fraction"]
    up, down = F.least(a * (1 - p), b * q), F.least(a * p, b * (1 - q))
    draw = F.pmod(F.xxhash64(open_one["key"], other["key"], F.lit(level)), F.lit(_UNIT)) / _UNIT
    words = F.when(draw * (up + down) < down, up).otherwise(-down)
    return open_one.withField("fraction", p + words / a), other.withField("fraction", q - words / b)


def _is_whole(one: Column) -> Column:
    return (one["fraction"] < _WHOLE) | (one["fraction"] > 1 - _WHOLE)


def _round_groups(units: DataFrame, level: int) -> DataFrame:
    """One row per group: ``settled`` documents and the ``rest``, null or one document with a fraction.

    Large documents come first, so the one that remains tends to be small.
    """
    groups = F.ceil(F.col("n_documents") / F.lit(float(GROUP) ** (level + 1)))
    grouped = (
        units.withColumn("group", F.pmod(F.xxhash64(F.col("unit.key"), F.lit(-1 - level)), groups))
        .groupBy("source", "n_documents", "group")
        .agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
    )
    kind = units.schema["unit"].dataType.simpleString()
    start = F.struct(F.lit(None).cast(kind).alias("rest"), F.array().cast(f"array<{kind}>").alias("settled"))

    def meet(state: Column, unit: Column) -> Column:
        pair = F.struct(*(x.alias(n) for x, n in zip(_settle(state["rest"], unit, level), ("one", "other"))))
        one, other = F.col("one"), F.col("other")
        settled = F.transform(
            F.array(pair),
            lambda both: F.when(
                _is_whole(both["one"]),
                F.struct(
                    F.when(~_is_whole(both["other"]), both["other"]).alias("rest"),
                    F.concat(
                        state["settled"],
                        F.when(_is_whole(both["other"]), F.array(both["one"], both["other"])).otherwise(F.array(both["one"])),
                    ).alias("settled"),
                ),
            ).otherwise(F.struct(both["one"].alias("rest"), F.concat(state["settled"], F.array(both["other"])).alias("settled"))),
        )[0]
        return (
            F.when(_is_whole(unit), F.struct(state["rest"].alias("rest"), F.concat(state["settled"], F.array(unit)).alias("settled")))
            .when(state["rest"].isNull(), F.struct(unit.alias("rest"), state["settled"].alias("settled")))
            .otherwise(settled)
        )

    return grouped.select("source", "n_documents", F.aggregate("units", start, meet).alias("r")).select(
        "source", "n_documents", "r.rest", "r.settled"
    )


def _made_up(rounded: DataFrame) -> DataFrame:
    """``row, change``: documents that gain or lose a copy so that their source comes closer to its target.

    ``rounded`` holds ``source, row, size, key, whole, extra`` and the ``exact`` number of copies. Larger documents
    are tried first, and each changes only if that brings the source closer.
    """
    change = F.when(F.col("extra") == 0, 1).otherwise(-1)
    one = F.struct("size", "key", "row", change.alias("change"))
    allowed = (F.col("whole") + F.col("extra") + change).between(0, MOST_COPIES)
    choices = (
        rounded.groupBy("source", change.alias("change"), F.floor(F.log2("size")).alias("doubling"), F.pmod("key", F.lit(CHOICES)).alias("nth"))
        .agg(F.min(F.when(allowed, one)).alias("one"), F.sum(F.col("size") * (F.col("exact") - F.col("whole") - F.col("extra"))).alias("missing"))
        .groupBy("source").agg(F.sum("missing").alias("missing"), F.sort_array(F.collect_list("one"), asc=False).alias("choices"))
    )
    start = F.struct(F.col("missing"), F.array().cast("array<struct<row: bigint, change: int>>").alias("changed"))

    def attempt(state: Column, choice: Column) -> Column:
        left = state["missing"] - choice["size"] * choice["change"]
        changed = F.concat(state["changed"], F.array(F.struct(choice["row"].alias("row"), choice["change"].alias("change"))))
        return F.when(F.abs(left) < F.abs(state["missing"]), F.struct(left.alias("missing"), changed.alias("changed"))).otherwise(state)

    return choices.select(F.explode(F.aggregate("choices", start, attempt)["changed"]).alias("one")).select("one.*")


def mix_sources(documents: DataFrame, key: Column | None = None) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` of every row of ``documents``.

    ``copies`` is how often the mix holds the document and ``taken`` the words
    that makes. ``key`` adds a long column of that name computed from the row,
    for joining the copies back to rows whose ids repeat.
    """
    key = F.xxhash64("doc_id", "text") if key is None else key
    sizes = saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), key.alias("key")), "sizes")
    targets = saved(source_targets(sizes), "targets")
    copies = F.col("target") / F.col("source_size")
    with_targets = sizes.join(broadcast_if_small(targets), sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    fields = {"size": F.col("size"), "key": F.col("key"), "doc_id": F.col("doc_id"), "whole": F.floor(copies).cast("int"), "fraction": copies % 1, "exact": copies}
    some = F.col("size") > 0
    units = with_targets.where(some).select("source", "n_documents", F.struct(*(c.alias(n) for n, c in fields.items())).alias("unit"))
    most = targets.agg(F.max("n_documents")).first()[0] or 0
    settled, level = [], 0
    while True:
        rounded = saved(_round_groups(units, level), "rounded")
        settled.append(rounded.select("source", F.explode("settled").alias("unit")))
        units = rounded.where("rest is not null").select("source", "n_documents", F.col("rest").alias("unit"))
        level += 1
        if most <= GROUP**level:
            break
    every = units.select("source", "unit")
    for part in settled:
        every = every.unionByName(part)
    rounded = every.select("source", "unit.*", F.round("unit.fraction").cast("int").alias("extra"), F.monotonically_increasing_id().alias("row"))
    rounded = saved(rounded.drop("fraction"), "rounded-copies")
    made_up = saved(_made_up(rounded), "made-up")
    number = F.col("whole") + F.col("extra") + F.coalesce("change", F.lit(0))
    taken = rounded.join(broadcast_if_small(made_up), "row", "left").select("source", "doc_id", "size", "key", number.cast("int").alias("copies"))
    wordless = sizes.where(~some).select("source", "doc_id", "size", "key", F.lit(1).alias("copies"))
    mixed = taken.unionByName(wordless)
    return mixed.join(broadcast_if_small(targets), mixed["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "key"
    )


def repeat_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with every row as often as the mix holds it."""
    key = F.xxhash64("doc_id", "text")
    copies = saved(mix_sources(documents, key).groupBy("key").agg(F.sum("copies").alias("copies"), F.count("*").alias("n")), "copies")
    # The documents' own columns travel in one, so none of them can clash with those made here.
    keyed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), key.alias("key"))
    if not copies.where("n > 1").isEmpty():  # repeated rows share their copies
        keyed = keyed.dropDuplicates(["key"])
    taken = copies.where("copies > 0").select("key", "copies")
    repeated = keyed.join(broadcast_if_small(taken), "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("document.*")
