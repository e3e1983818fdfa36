"""Classes of near-duplicate documents by weighted MinHash and an exact check.

A document is the multiset of its runs of five words; two texts are linked if
the weighted Jaccard similarity of these is at least 0.8, and linked texts are
in one class. Equal texts are folded into one first, so a text copied a million
times costs as much as one copied twice.

1. Each text gets a dart signature of 125 coordinates, in 25 bands of five. A
   pair at 0.8 shares a band with a probability above 0.9999.
2. Texts that share a band are tied to the band's first text, unless their
   signatures differ widely; those that differ are compared with each other.
   Connected ties form families: a superset of the classes.
3. Each family is compared exactly, and its links give the classes. A large one
   is first compared in random parts; then every two of its texts that are still
   in different classes are compared by signature, and exactly if that is close.

Texts of one to four words are one run. Null, empty and blank texts are equal. A
repeated row belongs to the class of its first occurrence.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.functions.sizing import broadcast_if_small
from stockpile.llm.components import connected_components
from stockpile.llm.dart_minhash import signature
from stockpile.llm.storage import saved
from stockpile.llm.text import encoded, map_batches, mixed, window_codes, word_codes

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5
LOOSE = 0.4  # agreement of signatures below which a shared band is put down to chance
CLOSE = 0.6  # agreement of signatures that a pair at 0.8 misses less than once in a million
FAMILY = 4_000  # texts of a family that are compared in one task


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of five words and how often each occurs."""
    codes = word_codes(encoded(text).split())
    runs = window_codes(codes, min(WORDS, max(len(codes), 1)))
    return np.unique(runs, return_counts=True) if len(runs) else (np.zeros(1, np.uint64), np.ones(1, np.int64))


def _signed(documents: DataFrame) -> DataFrame:
    """``doc_id, digest, coordinates, bands`` of every row."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests, coordinates, bands = [], [], []
        seeds = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        for text in batch.column("text").to_pylist():
            digests.append(hashlib.blake2b(encoded(text), digest_size=16).digest())
            runs, counts = shingles(text)
            darts = signature(runs, counts.astype(float), BANDS * BAND_ROWS)
            coordinates.append(darts.astype(np.uint16).tobytes())
            keys = seeds
            for column in darts.reshape(BANDS, BAND_ROWS).T:
                keys = mixed(keys ^ column)
            bands.append(keys.view(np.int64))
        columns = [pa.array(digests), pa.array(coordinates), pa.array(bands, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "digest", "coordinates", "bands"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, digest binary, coordinates binary, bands array<long>"
    return map_batches(documents.select("doc_id", "text"), sign, schema)


def _beside_first(texts: DataFrame) -> DataFrame:
    """``a, b, agreement, bands``: texts ``a`` that share ``bands`` with ``b``, the first text of each.

    ``agreement`` is the part of the signature that both have alike. Bands are
    listed only if ``a`` may have a partner there that is no match for ``b``.
    """
    members = texts.select("text_id", F.explode("bands").alias("band"))
    first = members.groupBy("band").agg(F.min("text_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    pairs = (
        members.join(first, "band").where("text_id > b")
        .groupBy(F.col("text_id").alias("a"), "b").agg(F.collect_list(F.when(F.col("n") > 2, F.col("band"))).alias("bands"))
    )
    signed = texts.select("text_id", "coordinates")

    def agree(batch: pa.RecordBatch) -> pa.RecordBatch:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in "xy")
        agreement = (x == y).mean(1)
        bands = pc.if_else(pa.array(agreement < LOOSE + 1 - CLOSE), batch.column("bands"), None)
        return pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(agreement), bands], ["a", "b", "agreement", "bands"]
        )

    both = (
        pairs.join(signed.withColumnsRenamed({"text_id": "a", "coordinates": "x"}), "a")
        .join(signed.withColumnsRenamed({"text_id": "b", "coordinates": "y"}), "b")
    )
    return map_batches(both.select("a", "b", "bands", "x", "y"), agree, "a long, b long, agreement double, bands array<long>")


def _families(texts: DataFrame) -> DataFrame:
    """``node, root`` of the texts that ties lead to a smaller one.

    Ties to the first text of a band suffice if all its texts then are in one
    family. In other bands, texts of different families are compared with each
    other. Those that agree with the first on ``LOOSE + 1 - CLOSE`` are left out:
    whatever agrees with them on ``CLOSE`` agrees with the first on ``LOOSE``.
    """
    beside = saved(_beside_first(texts), "beside-first")
    ties = beside.where(F.col("agreement") >= LOOSE).select("a", "b")
    families = connected_components(ties)
    others = beside.select(F.explode("bands").alias("band"), F.col("a").alias("node"))
    placed = others.join(families, "node", "left").select("band", "node", F.coalesce("root", "node").alias("class"))
    placed = saved(placed, "band-members")
    divided = (
        placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"))
        .where("low < high").select("band", "n")
    )
    met = _meetings(placed.join(divided, "band").withColumnRenamed("band", "root"), texts, one_per_class=True)
    return connected_components(families.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(met))


def link_similar(ids: np.ndarray, texts: list[str | None]) -> np.ndarray:
    """For every text the smallest id that chains of similar texts lead to.

    Texts spread from one to the next: a text that has joined a class is
    compared with those still outside, so nothing is compared after all have joined.
    """
    order = np.argsort(ids, kind="stable")
    sets = [shingles(texts[i]) for i in order]
    runs = np.concatenate([s[0] for s in sets])
    counts = np.concatenate([s[1] for s in sets])
    owner = np.repeat(np.arange(len(sets)), [len(s[0]) for s in sets])
    sizes = np.array([s[1].sum() for s in sets])
    root, outside = np.arange(len(sets)), np.ones(len(sets), bool)
    for start in range(len(sets)):
        if not outside[start]:
            continue
        outside[start] = False
        queue = [start]
        while queue and outside.any():
            one = queue.pop()
            if 2 * outside.sum() < len(np.unique(owner)):  # leave out what has joined
                keep = outside[owner]
                runs, counts, owner = runs[keep], counts[keep], owner[keep]
            own, weight = sets[one]
            at = np.minimum(np.searchsorted(own, runs), len(own) - 1)
            shared = np.bincount(owner, np.where(own[at] == runs, np.minimum(weight[at], counts), 0), len(sets))
            joined = np.flatnonzero(outside & (shared >= SIMILARITY * (sizes[one] + sizes - shared) - 1e-9))
            root[joined], outside[joined] = start, False
            queue.extend(joined.tolist())
    result = np.empty(len(sets), ids.dtype)
    result[order] = ids[order][root]
    return result


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of every row; ``class_id`` is the smallest ``doc_id`` of the class."""
    signed = saved(_signed(documents), "signatures")
    known = signed.where("doc_id is not null")
    texts = saved(
        known.groupBy("digest").agg(F.min("doc_id").alias("text_id")).join(known, "digest")
        .where("doc_id = text_id").select("text_id", "bands", "coordinates").dropDuplicates(["text_id"]),
        "texts",
    )
    families = _families(texts)
    members = families.select("node", "root").unionByName(families.select(F.col("root").alias("node"), "root").distinct())
    classes = _classes(documents, members, texts)
    first = signed.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    return (
        signed.select("doc_id", "digest").join(first, "digest")
        .join(broadcast_if_small(classes), "text_id", "left")
        .select("doc_id", F.coalesce("class_id", "text_id").alias("class_id"))
    )


def _classes(documents: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """``text_id, class_id`` of the members of families, from exact comparison.

    A family beyond ``FAMILY`` texts is compared in parts that are dealt twice,
    by different hashes, which joins most of what is dense; ``_links_across``
    finds the links that no part held.
    """
    members = saved(members, "members")
    parts = F.ceil(F.col("n") / FAMILY)
    sizes = members.groupBy("root").agg(F.count("*").alias("n"))
    rounds = F.when(F.col("n") > FAMILY, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    dealt = (
        members.join(sizes, "root").withColumn("round", F.explode(rounds))
        .select("node", "root", "round", F.pmod(F.xxhash64("node", "round"), parts).alias("part"))
    )
    compared = documents.select(F.col("doc_id").alias("node"), "text").join(broadcast_if_small(dealt), "node")

    def compare(family: pa.Table) -> pa.Table:
        ids = family.column("node").to_numpy()
        return pa.table({"a": ids, "b": link_similar(ids, family.column("text").to_pylist())})

    links = saved(compared.groupBy("root", "round", "part").applyInArrow(compare, "a long, b long"), "compared")
    classes = connected_components(links)
    large = sizes.where(F.col("n") > FAMILY)
    if not large.isEmpty():
        placed = (
            members.join(large, "root").join(classes.withColumnRenamed("root", "class"), "node", "left")
            .select("node", "root", "n", F.coalesce("class", "node").alias("class"))
        )
        classes = connected_components(links.unionByName(_links_across(documents, saved(placed, "placed"), texts)))
    return classes.select(F.col("node").alias("text_id"), F.col("root").alias("class_id"))


def close_pairs(ids: np.ndarray, classes: np.ndarray, signatures: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts of different classes whose signatures agree.

    Texts that are ``first`` are paired with the others, or with each other if there are no others.
    """
    one, other = np.flatnonzero(first), np.flatnonzero(~first)
    within = not len(other)
    other = one if within else other
    agreeing = np.zeros((len(one), len(other)), np.uint8)
    for coordinate in np.ascontiguousarray(signatures.T):
        agreeing += coordinate[one][:, None] == coordinate[other]
    close = (agreeing >= CLOSE * signatures.shape[1]) & (classes[one][:, None] != classes[other])
    a, b = np.nonzero(np.triu(close) if within else close)
    return ids[one[a]], ids[other[b]]


def _meetings(placed: DataFrame, texts: DataFrame, one_per_class: bool = False) -> DataFrame:
    """Pairs ``a, b`` of texts ``node`` of one group ``root`` of ``n`` texts whose signatures agree and whose classes differ.

    A group is dealt into blocks and every two blocks meet in a task, so no pair
    is left out. Only signatures are dealt. ``one_per_class`` returns one pair
    for every two classes that meet in a task, which is enough to unite them.
    """
    blocks = F.ceil(F.col("n") / FAMILY)
    dealt = (
        placed.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
        .join(texts.select(F.col("text_id").alias("node"), "coordinates"), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select(
            "root", "node", "class", "coordinates", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            (F.col("block") <= F.col("other")).alias("first"),
        )
    )

    def meet(both: pa.Table) -> pa.Table:
        signatures = np.frombuffer(b"".join(both.column("coordinates").to_pylist()), np.uint16).reshape(both.num_rows, -1)
        ids, classes = (both.column(c).to_numpy() for c in ("node", "class"))
        a, b = close_pairs(classes if one_per_class else ids, classes, signatures, both.column("first").to_numpy())
        if one_per_class and len(a):
            a, b = np.unique(np.stack([a, b]), axis=1)
        return pa.table({"a": a, "b": b})

    return saved(dealt.groupBy("root", "low", "high").applyInArrow(meet, "a long, b long"), "close-pairs")


def _links_across(documents: DataFrame, placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` between texts ``node`` of one family ``root`` of ``n`` texts that have different classes so far.

    The work grows with the square of a family that has not become one class.
    """
    divided = placed.groupBy("root").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    pairs = _meetings(placed.join(divided.select("root"), "root"), texts)

    def similar(batch: pa.RecordBatch) -> pa.RecordBatch:
        x, y = (batch.column(c).to_pylist() for c in "xy")
        linked = pa.array([len(set(link_similar(np.arange(2), [s, t]))) == 1 for s, t in zip(x, y)])
        return pa.RecordBatch.from_arrays([batch.column("a").filter(linked), batch.column("b").filter(linked)], ["a", "b"])

    named = documents.select("doc_id", "text")
    both = (
        pairs.join(named.withColumnsRenamed({"doc_id": "a", "text": "x"}), "a")
        .join(named.withColumnsRenamed({"doc_id": "b", "text": "y"}), "b")
    )
    return map_batches(both.select("a", "b", "x", "y"), similar, "a long, b long")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each class, the one with the smallest ``doc_id``.

    Rows without an id stay. Different texts under one id are judged each by itself.
    """
    named = documents.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        return _first_of_classes(documents)
    rows = named.select(F.struct(*named.columns).alias("row")).orderBy("row.doc_id", "row.text")
    numbered = saved(rows.select(F.monotonically_increasing_id().alias("doc_id"), "row.text", "row"), "numbered")
    return _first_of_classes(numbered).select("row.*").unionByName(documents.where("doc_id is null"))


def _first_of_classes(documents: DataFrame) -> DataFrame:
    """The rows without an id, and of each class the one with the smallest ``doc_id``, which is unique."""
    classes = near_duplicate_classes(documents).where("doc_id is not null")
    extra = saved(classes.where("doc_id <> class_id").select("doc_id"), "extra")
    return documents.join(broadcast_if_small(extra), "doc_id", "left_anti").select(*documents.columns)
