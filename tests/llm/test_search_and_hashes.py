"""Lexical search, SimHash groups and the manifest against direct computations on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stockpile.llm import lexical_search, merkle_manifest, simhash
from stockpile.sql_text import compose

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Columns that clash with names made on the way.
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, bits string, key int, path string, n string"


def sentence(draw: random.Random, words: int, kinds: int = 60) -> str:
    """Made-up words, the first kinds more often than the last."""
    return " ".join(f"W{int(kinds * draw.random() ** 2)}é" if draw.random() < 0.1 else f"w{int(kinds * draw.random() ** 2)}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    texts = [None, "", " \t\n", "-- ..", "one", "Two words", "w1 " * 30_000, "same W1 text w2", "same W1 text w2"]
    texts += [sentence(draw, draw.randint(1, 80)) for _ in range(300)]
    base = sentence(draw, 400, 5_000).split()
    for _ in range(60):  # near copies of one text
        copy = list(base)
        copy[draw.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    langs = ["en", "de", None, "é", "en"]
    return [(7 * i, t, None if i % 9 == 0 else "s", "lone" if i == 40 else langs[i % 5], None if i % 7 == 0 else i, "b", i, "p", "n") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_search_lists_the_documents_with_the_highest_scores(spark, documents, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 200)  # several blocks of queries
    draw = random.Random(6)
    queries = [(i, sentence(draw, draw.randint(1, 25))) for i in range(12)] + [(20, None), (21, ""), (22, "unheard"), (23, "same same text"), (23, "same same text")]
    found = lexical_search.search_documents(documents, spark.createDataFrame(queries, "item_id long, text string")).collect()

    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = {row[0]: Counter(terms.findall((row[1] or "").translate(SMALL))) for row in rows}
    held = [c for c in counts.values() if c]
    total, frequency = sum(sum(c.values()) for c in held), Counter(term for c in held for term in c)
    expected = []
    for item, text in sorted(set(queries), key=str):
        scores = []
        for doc_id, c in counts.items():
            m = 75 + 25 * sum(c.values()) * len(held) // total
            weighted = ((math.floor(1000 * math.log((2 * len(held) + 2) / (2 * frequency[t] + 1))), c[t]) for t in terms.findall((text or "").translate(SMALL)) if t in c)
            score = sum(w * (10**9 * tf // (1000 * tf + 12 * m)) for w, tf in weighted)
            scores += [(-score, doc_id)] if score else []
        expected += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:20], 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_search_agrees_with_its_sql(spark, documents):
    items = documents.where("doc_id % 5 = 0 and n_chars > 9").select(F.col("doc_id").alias("item_id"), "text")
    with duckdb.connect() as db:
        db.register("documents", documents.select("doc_id", "text").toPandas())
        db.register("benchmark", items.toPandas())
        expected = db.execute(compose("llm/ranked_documents.sql")).fetchall()
    assert sorted(map(tuple, lexical_search.search_documents(documents, items).collect())) == sorted(expected)


def test_search_of_empty_tables(spark, documents):
    queries = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search_documents(documents.limit(0), queries).isEmpty()
    assert lexical_search.search_documents(documents, queries.limit(0)).isEmpty()


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(SMALL))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(len(words) - 3, min(len(words), 1)))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("cell", [4_000, 9])  # the second cuts groups into blocks
def test_close_fingerprints_link_documents(documents, rows, monkeypatch, cell):
    monkeypatch.setattr(simhash, "CELL", cell)
    monkeypatch.setattr(simhash, "COMMON", 2)
    found = {row.doc_id: row for row in simhash.simhash_components(documents).collect()}
    prints = {row[0]: plain_fingerprint(row[1]) for row in rows}
    group = {doc_id: doc_id for doc_id in prints}
    changed = True
    while changed:
        before = dict(group)
        for a, x in prints.items():
            group[a] = min(group[b] for b, y in prints.items() if (x ^ y).bit_count() <= 4)
        changed = group != before
    assert {i: (row.fingerprint, row.component_id) for i, row in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(rows) - 50


def test_fingerprints_of_long_texts_and_links_far_apart(monkeypatch):
    text = sentence(random.Random(8), 500, 5_000)
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "_AT_ONCE", 7)
    assert simhash.fingerprint(text) == whole == plain_fingerprint(text)
    for number in (10, 10**8, 10**10):  # any four bits leave one of the masks untouched
        masks = simhash.block_masks(number)
        for seed in range(200):
            spoilt = sum(1 << bit for bit in random.Random(seed).sample(range(64), 4))
            assert any(not mask & spoilt for mask in masks)


def test_simhash_of_an_empty_table(documents):
    assert simhash.simhash_components(documents.limit(0)).isEmpty()


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, source, lang, n_chars):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def climb(hashes):
    """The top of a tree and every leaf's siblings before and after it, level by level."""
    siblings, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, place in enumerate(at):
            first = place // 8 * 8
            siblings[i].append(("".join(hashes[first:place]), "".join(hashes[place + 1 : first + 8])))
            at[i] = place // 8
        hashes = [digest(*hashes[i : i + 8]) for i in range(0, len(hashes), 8)]
    return hashes[0], siblings


def test_manifest_proves_every_unchanged_document(documents, rows):
    later = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    found = {row.doc_id: row for row in merkle_manifest.verify_documents(documents.withColumn("later", later), {"text": "later"}).collect()}
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[3], []).append(row[:5])
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([leaf(*row) for row in groups[lang]]) for lang in langs}
    root, upper = climb([trees[lang][0] for lang in langs])
    for place, lang in enumerate(langs):
        for row, siblings in zip(groups[lang], trees[lang][1]):
            proof = [*siblings, *upper[place]]
            text = row[1].lower() if row[1] and row[0] % 2 == 0 else row[1]
            folded = leaf(row[0], text, *row[2:])
            for before, after in proof:
                folded = digest(before, folded, after)
            of = found[row[0]]
            assert (of.leaf, of.subroot, of.root, of.folded_root) == (leaf(*row), trees[lang][0], root, folded)
            assert of.proof_sha256 == digest(*[h for pair in proof for h in pair])
            assert of.verified == (text == row[1])
    assert len(found) == len(rows)


def test_manifest_of_few_rows(documents):
    assert merkle_manifest.verify_documents(documents.limit(0), {}).isEmpty()
    only = merkle_manifest.verify_documents(documents.where("doc_id = 42"), {}).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified
    twice = documents.where("doc_id = 42")
    assert merkle_manifest.verify_documents(twice.unionByName(twice), {}).where("verified").count() == 2
