"""Ranked lexical search: the documents that match each query text best.

Only terms that some query holds matter, so every document becomes a short
vector of those terms, most frequent first. Tasks hang the vectors of some
thousand documents into a tree in which documents that begin with the same terms share
a path. Each branch knows the highest count of every term below it and the
smallest length penalty, which bound the score of all its documents. A query
walks the tree depth first, best branch first, and leaves out every branch
that cannot reach the documents it has already found.

Terms are runs of ASCII letters, ASCII digits and characters beyond ASCII;
only A to Z are lower-cased. Scores are whole numbers:

    weight of a term     w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    length penalty       m = 75 + (25 * n * N) div L
    score                sum of w * ((10^9 * tf) div (1000 * tf + 12 * m)) over the query's terms

with N documents that hold a term, L terms in all of them, n in this one, df
documents with the term and tf occurrences here.

Null and empty texts hold no term: such a document only never matches, such a
query finds nothing. Equal scores go by the smaller ``doc_id``; documents
without an id count, but are not listed. A repeated query row counts once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from stockpile.llm.storage import saved
from stockpile.llm.text import encoded, map_batches

LISTED = 20
QUERY_BYTES = 4 << 20  # query text searched for at a time; the terms of this much go to every task
TREE_DOCUMENTS = 16_000
LEAF_DOCUMENTS = 48
_FOLDED = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included."""
    return encoded(text).translate(_FOLDED).split()


def term_vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document; ``terms`` are numbers of the vocabulary."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, found, owners = [], [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            words = terms(text)
            known = [t for t in map(vocabulary.get, words) if t is not None]
            lengths.append(len(words))
            found.extend(known)
            owners.append(len(known))
        owner = np.repeat(np.arange(batch.num_rows), owners)
        cells, counts = np.unique(owner * len(vocabulary) + np.array(found, np.int64), return_counts=True)
        ends = np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
        held = cells % max(len(vocabulary), 1)
        columns = [
            batch.column("doc_id"), pa.array(lengths, pa.int64()),
            pa.ListArray.from_arrays(ends, held.astype(np.int32)), pa.ListArray.from_arrays(ends, counts.astype(np.int64)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return map_batches(documents.select("doc_id", "text"), count, "doc_id long, n long, terms array<int>, counts array<long>")


def gain(counts: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of its weight: more for higher counts, less for higher penalties."""
    return (1_000_000_000 * counts) // (1000 * counts + 12 * penalties)


class TermTree:
    """Documents by their term vectors, with a bound for the score below every branch.

    ``terms`` holds the vectors one after the other, each in ascending order of
    numbers that count terms from the most frequent one; ``starts`` has one more
    entry than there are documents.
    """

    def __init__(self, ids: np.ndarray, penalties: np.ndarray, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        packed = terms.astype(">u4").tobytes()
        vectors = [packed[4 * a : 4 * b] for a, b in zip(starts[:-1], starts[1:])]
        order = np.array(sorted(range(len(ids)), key=vectors.__getitem__), np.int64)
        sizes = np.diff(starts)[order]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        source = np.arange(self.starts[-1]) + np.repeat(starts[:-1][order] - self.starts[:-1], sizes)
        self.ids, self.terms, counts = ids[order], terms[source], counts[source]
        penalties = penalties[order]
        self.gains = gain(counts, np.repeat(penalties, sizes))
        self._grow([vectors[i] for i in order])
        self._bound(penalties, counts)

    def _grow(self, vectors: list[bytes]) -> None:
        """Branches as ranges of the sorted documents; small neighbouring branches share a leaf."""
        self.ranges, self.parents, self.children = [(0, len(vectors))], [-1], [[]]
        open_branches = [(0, 0)]
        while open_branches:
            branch, depth = open_branches.pop()
            low, high = self.ranges[branch]
            first, last = vectors[low], vectors[high - 1]
            if high - low <= LEAF_DOCUMENTS or first == last:
                continue
            while first[4 * depth : 4 * depth + 4] == last[4 * depth : 4 * depth + 4]:
                depth += 1
            at = self.starts[low:high] + depth
            ended = at >= self.starts[low + 1 : high + 1]
            following = np.where(ended, -1, self.terms[np.where(ended, 0, at)])
            cuts = [*(low + 1 + np.flatnonzero(np.diff(following))).tolist(), high]
            begin = end = low
            for cut in cuts:
                if cut - begin > LEAF_DOCUMENTS and end > begin:
                    self._add(branch, begin, end)
                    begin = end
                end = cut
                if end - begin > LEAF_DOCUMENTS:
                    open_branches.append((self._add(branch, begin, end), depth))
                    begin = end
            if end > begin:
                self._add(branch, begin, end)

    def _add(self, parent: int, low: int, high: int) -> int:
        self.ranges.append((low, high))
        self.parents.append(parent)
        self.children.append([])
        self.children[parent].append(len(self.ranges) - 1)
        return len(self.ranges) - 1

    def _bound(self, penalties: np.ndarray, counts: np.ndarray) -> None:
        """Highest count of every term and smallest penalty below each branch, from the leaves up."""
        parents = np.array(self.parents)
        levels = np.zeros(len(parents), np.int64)
        for branch in range(1, len(parents)):
            levels[branch] = levels[parents[branch]] + 1
        least = np.array([penalties[low:high].min() for low, high in self.ranges])
        width = int(self.terms.max()) + 1
        leaf_of = np.zeros(len(self.ids), np.int64)
        for branch, (low, high) in enumerate(self.ranges):
            if not self.children[branch]:
                leaf_of[low:high] = branch
        of_leaves, counts = _highest(np.repeat(leaf_of, np.diff(self.starts)) * width + self.terms, counts)
        level_of = levels[of_leaves // width]
        cells, highest, done = of_leaves[:0], counts[:0], []
        for level in range(int(levels.max()), -1, -1):
            own = level_of == level
            lifted = parents[cells // width] * width + cells % width
            cells, highest = _highest(np.concatenate([of_leaves[own], lifted]), np.concatenate([counts[own], highest]))
            done.append((cells, highest))
        cells, highest = (np.concatenate(part) for part in zip(*done))
        branches, held = cells // width, cells % width
        order = np.argsort(held, kind="stable")
        self.branches, self.limits = branches[order], gain(highest, least[branches])[order]
        self.slots = np.searchsorted(held[order], np.arange(width + 1))

    def search(self, weights: dict[int, int], best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``best`` with the tree's better documents: at most ``LISTED`` pairs of negative score and id, in order.

        ``weights`` gives the total weight of each term of the query.
        """
        bounds = np.zeros(len(self.ranges), np.int64)
        by_term = np.zeros(len(self.slots), np.int64)
        for term, weight in weights.items():
            if term < len(self.slots) - 1:
                by_term[term] = weight
                of_term = slice(self.slots[term], self.slots[term + 1])
                bounds[self.branches[of_term]] += weight * self.limits[of_term]
        bounds = bounds.tolist()
        waiting = [0]
        while waiting:
            branch = waiting.pop()
            if bounds[branch] < (-best[-1][0] if len(best) == LISTED else 1):
                continue
            if self.children[branch]:
                waiting.extend(sorted(self.children[branch], key=bounds.__getitem__))
                continue
            low, high = self.ranges[branch]
            held = slice(self.starts[low], self.starts[high])
            scores = np.add.reduceat(by_term[self.terms[held]] * self.gains[held], self.starts[low:high] - self.starts[low])
            lowest = -best[-1][0] if len(best) == LISTED else 1
            good = np.flatnonzero(scores >= lowest)
            if len(good):
                best = sorted([*best, *zip((-scores[good]).tolist(), self.ids[low:high][good].tolist())])[:LISTED]
        return best


def _highest(cells: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct cell with its highest count."""
    order = np.argsort(cells, kind="stable")
    cells, counts = cells[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
    return cells[first], np.maximum.reduceat(counts, first)


def search_documents(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``LISTED`` best documents for every row of ``queries(item_id, text)``."""
    queries = queries.select("item_id", "text").where("text is not null").distinct()
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // QUERY_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, [_search_block(documents, queries.where(block == b).collect()) for b in range(blocks)])


def _search_block(documents: DataFrame, queries: list[Row]) -> DataFrame:
    """The search for queries whose terms fit in every task."""
    held = [terms(query.text) for query in queries]
    vocabulary = {term: number for number, term in enumerate(sorted({term for words in held for term in words}))}
    vectors = saved(term_vectors(documents, vocabulary), "term-vectors")
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, number in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = number
    ranks = np.empty(len(vocabulary), np.int64)
    ranks[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))
    weights = [math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1))) for df in frequency.tolist()]
    wanted: list[dict[int, int]] = []
    for words in held:
        wanted.append({})
        for number in map(vocabulary.__getitem__, words):
            rank = int(ranks[number])
            wanted[-1][rank] = wanted[-1].get(rank, 0) + weights[number]

    def plant(batches: list[pa.RecordBatch]) -> TermTree:
        table = pa.Table.from_batches(batches).combine_chunks()
        lists = table.column("terms").combine_chunks()
        starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)
        order_in = ranks[lists.flatten().to_numpy()]
        order = np.lexsort((order_in, np.repeat(np.arange(table.num_rows), np.diff(starts))))
        counts = table.column("counts").combine_chunks().flatten().to_numpy()
        penalties = 75 + 25 * table.column("n").to_numpy() * total.documents // total.terms
        return TermTree(table.column("doc_id").to_numpy(), penalties, starts, order_in[order], counts[order])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for tree in map(plant, _grouped(batches, TREE_DOCUMENTS)):
            best = [tree.search(weighted, known) for weighted, known in zip(wanted, best)]
        rows = [(i, doc_id, -score) for i, known in enumerate(best) for score, doc_id in known]
        if rows:
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    matching = vectors.where("doc_id is not null and size(terms) > 0")
    ids = documents.sparkSession.createDataFrame([(i, query.item_id) for i, query in enumerate(queries)], "query long, item_id long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = matching.mapInArrow(search, "query long, doc_id long, score long").withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= LISTED).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def _grouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """Consecutive batches in groups of about ``size`` rows."""
    group, rows = [], 0
    for batch in batches:
        if batch.num_rows:
            group.append(batch)
            rows += batch.num_rows
        if rows >= size:
            yield group
            group, rows = [], 0
    if group:
        yield group
