"""A manifest that proves which rows a dataset holds and that none has changed.

Every row is a leaf: the hash of its columns. Leaves of one group (a language,
say), in order of their id, are hashed eight at a time, the results again, until one
hash stands for the group; the groups' hashes, in order of the groups, give the root in the
same way. Whoever trusts the root can check a single row with the hashes of
its siblings on the way up, without the other rows.

A level of the tree is one grouped aggregate: every parent spreads its children
over eight columns, one for each slot. All columns together are hashed to give
the parent; all but a child's own are its siblings.

Hashes are SHA-256 in lower-case hex, over the inputs' text one after the other.
A null column counts as ``-``, any other as its length in UTF-8 bytes, a colon and its text,
so no two different rows have the same input. The last parent of a level may have
fewer children, even one; a group of one row is represented by its leaf. Null groups come
first. Rows that share an id are ordered by their hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpile.functions.sizing import broadcast_if_small
from stockpile.llm.storage import saved

FANOUT = 8
SLOTS = [f"slot_{i}" for i in range(FANOUT)]
_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def row_hash(*columns: Column) -> Column:
    """The leaf of a row with the given columns."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with its siblings, an array of ``before, after`` from the lowest level up."""
    return F.aggregate(path, leaf, lambda node, siblings: F.sha2(F.concat(siblings.before, node, siblings.after), 256))


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place ``pos`` in their group ``key`` and its size ``n``.

    Rows are sorted across the whole cluster; a place is the place within a
    partition plus the sizes of the group's earlier partitions, so no group has
    to fit in one task.
    """
    sorted_rows = saved(nodes.orderBy("key", *order).withColumn("at", F.monotonically_increasing_id()), "ordered-nodes")
    part = F.shiftrightunsigned("at", _ROW_BITS)
    so_far = Window.partitionBy("key").orderBy("part")
    parts = (
        sorted_rows.groupBy("key", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
        .select(
            "key", "part", (F.sum("rows").over(so_far) - F.col("rows") - F.col("first")).alias("shift"),
            F.sum("rows").over(Window.partitionBy("key")).alias("n"),
        )
    )
    return (
        sorted_rows.withColumn("part", part).join(broadcast_if_small(parts), ["key", "part"])
        .withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")
    )


def _parents(nodes: DataFrame) -> DataFrame:
    """Every run of eight nodes as a row: the children's hashes by slot, and their common hash."""
    slot = F.pmod("pos", F.lit(FANOUT))
    children = [F.max(F.when(slot == i, F.col("hash"))).alias(name) for i, name in enumerate(SLOTS)]
    runs = nodes.groupBy("key", F.floor(F.col("pos") / FANOUT).alias("pos"), F.ceil(F.col("n") / FANOUT).alias("n")).agg(*children)
    return runs.withColumn("hash", F.sha2(F.concat_ws("", *SLOTS), 256))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels of parents above ``nodes(key, pos, n, hash)`` from the lowest up, and ``key, hash`` of every group's top."""
    levels, tops = [], nodes.where("n = 1").select("key", "hash")
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while largest > 1:
        nodes = saved(_parents(nodes.where("n > 1")), "manifest-level")
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("n = 1").select("key", "hash"))
        largest = -(-largest // FANOUT)
    return levels, tops


def _with_path(nodes: DataFrame, parents: DataFrame | None, tops: DataFrame) -> DataFrame:
    """``nodes`` with ``path``, their siblings from here to the root.

    ``parents`` have a path themselves; ``tops(key, above)`` has the siblings above each group.
    """
    nodes = nodes.join(broadcast_if_small(tops), "key")
    if parents is None:
        return nodes.withColumnRenamed("above", "path")
    slot = F.pmod("pos", F.lit(FANOUT))
    before = F.concat_ws("", *[F.when(slot > i, F.col(name)) for i, name in enumerate(SLOTS)])
    after = F.concat_ws("", *[F.when(slot < i, F.col(name)) for i, name in enumerate(SLOTS)])
    siblings = F.struct(before.alias("before"), after.alias("after"))
    upper = parents.select("key", F.col("pos").alias("parent"), *SLOTS, F.col("path").alias("upper"))
    joined = nodes.withColumn("parent", F.floor(F.col("pos") / FANOUT)).join(upper, ["key", "parent"], "left")
    path = F.when(F.col("n") == 1, F.col("above")).otherwise(F.concat(F.array(siblings), "upper"))
    return joined.withColumn("path", path).drop("parent", "upper", "above", *SLOTS)


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``leaves`` with their siblings on every level; each level is read once, from the top down."""
    parents = None
    for level in reversed(levels):
        slots = level.select("key", "pos", *SLOTS)
        parents = _with_path(level.drop(*SLOTS), parents, tops).join(slots, ["key", "pos"])
    return _with_path(leaves, parents, tops)


def build_manifest(rows: DataFrame) -> DataFrame:
    """The manifest of ``rows(id, group, leaf)``: these columns and any others, with ``subroot``, ``root`` and ``path``.

    ``path`` is what ``fold_path`` needs to get from the leaf to the root.
    """
    key = F.coalesce(F.concat(F.lit("+"), F.col("group").cast("string")), F.lit(""))
    leaves = _placed(saved(rows.withColumn("key", key).withColumn("hash", F.col("leaf")), "leaves"), "id", "hash")
    levels, subroots = _grow(leaves)
    subroots = saved(subroots.select(F.lit("").alias("key"), F.col("key").alias("member"), "hash"), "subroots")
    groups = _placed(subroots, "member")
    upper_levels, root = _grow(groups)
    no_siblings = F.array().cast("array<struct<before:string,after:string>>")
    above = _with_paths(groups, upper_levels, root.select("key", no_siblings.alias("above")))
    above = saved(above.select(F.col("member").alias("key"), F.col("path").alias("above"), F.col("hash").alias("subroot")), "group-paths")
    manifest = _with_paths(leaves, levels, above.select("key", "above"))
    return (
        manifest.join(broadcast_if_small(above.select("key", "subroot")), "key")
        .withColumn("root", root.select("hash").scalar())
        .drop("key", "hash", "n", "pos")
    )


def verify_documents(documents: DataFrame, received: dict[str, str]) -> DataFrame:
    """Whether every document, as it was received, is the one that the manifest of ``documents`` lists.

    ``received`` names, for columns that came back, the column with what was received. The result has
    ``doc_id``, the document's ``leaf``, its language's ``subroot``, the ``root``, ``proof_sha256`` (the hash of all its
    siblings), ``folded_root`` (the root that the received document leads to) and ``verified``.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    rows = documents.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("group"), row_hash(*map(F.col, columns)).alias("leaf"),
        row_hash(*[F.col(received.get(name, name)) for name in columns]).alias("received"),
    )
    manifest = build_manifest(rows)
    siblings = F.flatten(F.transform("path", lambda level: F.array(level.before, level.after)))
    return manifest.select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256"),
        fold_path(F.col("received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
