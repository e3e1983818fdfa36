"""Text operators on small made-up rows, odd ones included, against direct computations."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from conftest import data_dir
from stockpile.llm import license_scan, mixing, near_duplicates, packing, personal_data, quality, token_counts
from stockpile.llm.boosted_trees import train
from stockpile.llm.hash_forest import forest_size, nearest_neighbours, ranges_seen
from stockpile.llm.packing_plan import plan_sequences
from stockpile.llm.repeated_passages import STRETCHES_PER_SHARD, earliest_holders, remove_repeated_passages
from stockpile.llm.web_archive import DICTIONARY_MAGIC, archive_records, parse_record, read_archives, train_dictionary, warc_record, write_archives

SCHEMA = "doc_id long, text string, source string, size string, bands int"  # the last two clash with columns made on the way


def prose(seed: int, words: int) -> str:
    """Made-up words for tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioklmnrst", k=draw.randint(2, 7))) for _ in range(words))


def table(spark, texts, sources=("a", "b", None)):
    rows = [(i, text, sources[i % len(sources)], "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \t\n", "one", "é" * 30_000, "a b", "same words again", "same words again"]


@pytest.fixture(scope="module")
def documents(spark):
    base = prose(1, 300)
    near = base.split()
    near[150] = "changed"
    shared = prose(2, 60)
    texts = [*ODD, base, " ".join(near), base, f"{prose(3, 80)} {shared} {prose(4, 50)}", f"{shared} {prose(5, 70)}"]
    return table(spark, texts).cache()


def texts_of(df):
    return {row.doc_id: row.text for row in df.collect()}


def test_near_duplicates_share_a_class(documents):
    classes = dict(near_duplicates.near_duplicate_classes(documents).select("doc_id", "class_id").collect())
    assert classes == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8, 10: 8, 11: 11, 12: 12}
    kept = near_duplicates.drop_near_duplicates(documents)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 8, 11, 12]
    assert kept.columns == documents.columns


def test_different_texts_under_one_id_stay(spark):
    one, two, three = prose(21, 40), prose(22, 40), prose(23, 40)
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, one)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one), (2, two), (3, three), (None, one)], key=str)


def test_linked_texts_match_all_pairs():
    draw = random.Random(7)
    base = [prose(8, 120).split() for _ in range(3)]
    texts = []
    for i in range(40):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 6)):
            words[draw.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    ids = np.arange(40)
    found = near_duplicates.link_similar(ids, texts)
    sets = [dict(zip(*map(np.ndarray.tolist, near_duplicates.shingles(t)))) for t in texts]
    root = list(range(40))
    for _ in range(40):
        for a in range(40):
            for b in range(40):
                least = sum(min(sets[a].get(k, 0), sets[b].get(k, 0)) for k in sets[a])
                if least >= 0.8 * (sum(sets[a].values()) + sum(sets[b].values()) - least):
                    root[a] = root[b] = min(root[a], root[b])
    assert found.tolist() == root


def test_large_families_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FAMILY", 12)
    # Made-up texts of 10 passages out of 14: one family, in which few pairs are similar enough to be linked.
    draw, passages = random.Random(11), [prose(100 + i, 30) for i in range(14)]
    texts = [" ".join(passages[i] for i in sorted(draw.sample(range(14), 10))) for _ in range(150)]
    texts = [f"{text} {prose(300 + i, 15)}" for i, text in enumerate(texts)]
    expected = near_duplicates.link_similar(np.arange(150), texts).tolist()
    assert 20 < len(set(expected)) < 145
    found = dict(near_duplicates.near_duplicate_classes(table(spark, texts)).select("doc_id", "class_id").collect())
    assert [found[i] for i in range(150)] == expected


def test_no_link_is_lost_behind_less_similar_texts(spark):
    # Made-up signatures: ten texts with smaller ids head every band that the pair 100, 101 shares, and agree on nothing else.
    size, draw = near_duplicates.BANDS * near_duplicates.BAND_ROWS, np.random.default_rng(5)
    pair = draw.integers(0, 1 << 16, size).astype(np.uint16)
    other = pair.copy()
    other[50:75] += 1
    heads = [draw.integers(0, 1 << 16, size).astype(np.uint16) for _ in range(10)]
    rows = [(i, [i], head.tobytes()) for i, head in enumerate(heads)]
    rows += [(100, list(range(10)), pair.tobytes()), (101, list(range(10)), other.tobytes())]
    families = near_duplicates._families(spark.createDataFrame(rows, "text_id long, bands array<long>, coordinates binary"))
    assert [tuple(row) for row in families.collect()] == [(101, 100)]


def test_families_hold_every_close_pair_that_shares_a_band(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FAMILY", 8)
    # Made-up signatures in a few crowded bands, whose texts agree to all degrees.
    size, draw = near_duplicates.BANDS * near_duplicates.BAND_ROWS, np.random.default_rng(6)
    bases = draw.integers(0, 1 << 16, (12, size))
    signatures = np.array([np.where(draw.random(size) < draw.uniform(0, 0.6), draw.integers(0, 1 << 16, size), bases[i % 12]) for i in range(120)])
    signatures = signatures.astype(np.uint16)
    bands = draw.integers(0, 6, (120, 2))
    rows = [(i, sorted(set(b.tolist())), s.tobytes()) for i, (b, s) in enumerate(zip(bands, signatures))]
    found = near_duplicates._families(spark.createDataFrame(rows, "text_id long, bands array<long>, coordinates binary"))
    root = dict(found.collect())
    pairs = [
        (a, b) for a in range(120) for b in range(a)
        if (signatures[a] == signatures[b]).mean() >= near_duplicates.CLOSE and set(rows[a][1]) & set(rows[b][1])
    ]
    assert len(pairs) > 50 and all(root.get(a, a) == root.get(b, b) for a, b in pairs)
    assert len({root.get(i, i) for i in range(120)}) > 12


def test_repeated_passages_match_every_window(documents):
    first, expected = {}, {}
    for doc_id, text in sorted(texts_of(documents).items()):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        removed = {i + k for i, w in enumerate(windows) if w in first for k in range(13)}
        for w in windows:
            first.setdefault(w, doc_id)
        kept = b" ".join(w for i, w in enumerate(words) if i not in removed)
        expected[doc_id] = (len(words), len(removed), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(documents).collect()}
    assert found == expected
    assert found[12][1] == 60


def test_a_shard_of_passages_takes_little_memory():
    draw = np.random.default_rng(1)
    stretches = [draw.integers(0, 50_000, 18).astype(np.uint32).tobytes() for _ in range(STRETCHES_PER_SHARD)]
    tracemalloc.start()
    earliest_holders(stretches, np.arange(len(stretches)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_rows_of_one_id_lose_the_words_of_their_own_text(spark):
    shared, other = prose(21, 30), prose(22, 30)
    rows = [(1, shared), (2, f"{prose(23, 20)} {shared}"), (2, other), (None, shared), (3, other), (3, f"{other} end")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_words", "n_removed")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, 30, 0), (2, 50, 30), (2, 30, 0), (None, 30, 0), (3, 30, 30), (3, 31, 30)], key=str
    )


def test_packing_places_every_token_once(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 64
    rows = packing.pack_documents(documents, path, capacity).collect()
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, text in texts_of(documents).items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for k, r in enumerate(sorted(by_document[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at)
            assert r.length == capacity or k == 0
            assert zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes()) == r.ids_crc32
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_plan_uses_every_piece_with_little_padding():
    counts = np.bincount(np.random.default_rng(3).integers(1, 129, 5000), minlength=129)
    left, sequences = counts.copy(), 0
    for lengths, each, copies in plan_sequences(counts):
        assert (lengths * each).sum() <= 128
        left[lengths] -= copies * each
        sequences += copies
    assert not left.any()
    assert sequences <= 1.01 * (counts * np.arange(129)).sum() / 128 + 1


def test_token_counts_of_spliced_chunks_match_whole_texts(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [t or "" for t in texts_of(documents).values()] + ["ab" * 3000 + " x" * 50, " " * 4000 + "q", "日本 <0x41>é" * 900]
    whole = token_counts.TokenCounter(path, chunk=10**9).count(texts)
    for chunk, overlap in ((300, 8), (1000, 64)):
        assert token_counts.TokenCounter(path, chunk, overlap).count(texts) == whole
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents, path).collect()}
    assert [counted[i] for i in sorted(counted)] == whole[:-3]


def test_mixing_keeps_to_targets_and_limits(spark):
    docs = table(spark, [None, "", *(prose(i, 5 + i % 90) for i in range(900))])
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 902
    assert all(r.taken <= 3 * r["size"] for r in rows)
    taken = {}
    for r in rows:
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert len(taken) == 3
    assert all(abs(words / target - 1) < 0.01 for target, words in taken.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert mixing.repeat_documents(docs).count() == sum(r.copies for r in rows)


def direct_targets(sizes):
    """The target of each source, found by sharing all words again and again until no source is above three times its own."""
    names = sorted((name for name in sizes if name is not None), key=lambda name: [ord(c) for c in name]) + [None] * (None in sizes)
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    capped = {}
    while True:
        left, open_ones = sum(sizes.values()) - sum(capped.values()), [name for name in names if name not in capped]
        shares = {name: left * weight[name] / sum(weight[n] for n in open_ones) for name in open_ones}
        above = {name: 3 * sizes[name] for name in open_ones if shares[name] > 3 * sizes[name]}
        if not above:
            return {**capped, **shares}
        capped |= above


def test_every_source_comes_near_its_target(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    sizes, lengths = {}, {}
    for row in docs.select("source", "text").collect():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
        sizes[row.source] = sizes.get(row.source, 0) + words
        lengths.setdefault(row.source, []).append(words)
    expected = direct_targets(sizes)
    mixed = mixing.mix_sources(docs.withColumn("key", F.lit("x"))).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max("copies").alias("most"))
    found = {row.source_size: row for row in mixed.collect()}
    assert len(set(sizes.values())) == len(sizes) == len(found) > 3
    for source, size in sizes.items():
        assert found[size].target == pytest.approx(expected[source])
        assert abs(found[size].taken - expected[source]) <= np.median(lengths[source]) / 2
        assert found[size].most <= 3


def test_fixed_personal_data_follows_the_patterns():
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    draw = random.Random(5)
    # Made-up strings dense in the characters that the patterns use.
    for _ in range(300):
        text = "".join(draw.choices(["a@b.c", "@", ".", "+1 ", "555", "4111 1111 1111 1111", " ", "-", "9.8.7.6", "x", "(2)"], k=25))
        expected = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                checks = (
                    lambda: True,
                    lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    lambda: 16 <= len(digits) <= 19 and personal_data._luhn(digits),
                    lambda: 8 <= len(digits) <= 15,
                )
                if checks[kind]():
                    expected.append((kind, *m.span()))
        assert personal_data.fixed_spans(text) == expected


def test_weak_supervision_adds_spans(spark):
    # Made-up personal data.
    texts = ["mail ann@example.com now", "card 4111111111111111 1.2.3.4", "call +1 (212) 555-0188 or (212) 555-0188 today", None, ""] * 20
    docs = table(spark, texts)
    classifier = personal_data.fit_span_classifier(docs)
    spans = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs, classifier).collect()}
    assert spans[0] == "email:5:20"
    assert "card:5:21" in spans[1]
    assert spans[3] == spans[4] == ""
    assert personal_data.redact(texts[0], classifier) == "mail [EMAIL] now"


def test_quality_statistics_and_trees():
    counts, _ = quality.text_statistics("a b c\na b c\n#x é\n\n")
    assert counts == [8, 9, 1, 1, 6]
    assert quality.text_statistics(None)[0] == [0] * 5
    draw = np.random.default_rng(0)
    x = draw.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (draw.random(4000) < 0.05)).astype(float)
    forest = train(x[:3000], y[:3000], np.array([1, -1, 0]))
    assert ((forest.probability(x[3000:]) > 0.5) == (x[3000:, 0] > 0.5)).mean() > 0.95
    line = np.tile(x[:1], (50, 1))
    for feature, sign in ((0, 1), (1, -1)):
        moved = line.copy()
        moved[:, feature] = np.linspace(0, 1, 50)
        assert (sign * np.diff(forest.margin(moved)) >= -1e-12).all()


def test_license_notices_are_found(spark):
    texts = [f"{prose(1, 40)}\nLicensed under CC BY-NC 4.0.", f"{prose(2, 9)}\nAll rights reserved.\n{prose(3, 9)}", prose(4, 90), None, ""]
    found = license_scan.scan_licenses(table(spark, texts), license_scan.notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "CC-BY-NC-4.0"), (1, "all-rights-reserved")}


def test_short_license_notices_are_found_inside_lines(spark):
    # Made-up notices.
    texts = ["Copyright 2024 Acme Inc. All rights reserved.", f"{prose(5, 30)} ALL RIGHTS\nRESERVED {prose(6, 30)}", "Overall rights reserved."]
    found = license_scan.scan_licenses(table(spark, texts), license_scan.notices(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "all-rights-reserved"), (1, "all-rights-reserved")]


def test_standard_license_notices_are_known(spark):
    gnu = "you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation"
    eclipse = "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is"
    texts = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License": {"CC-BY-4.0"},
        "licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": {"CC-BY-NC-SA-3.0"},
        gnu.format("General Public License"): {"GPL"},
        gnu.format("Lesser General Public License"): {"LGPL"},
        gnu.format("Affero General Public License"): {"AGPL-3.0"},
        eclipse: {"EPL-2.0"},
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "# SPDX-License-Identifier: GPL-2.0-or-later": {"GPL-2.0"},
        "# SPDX-License-Identifier: MIT OR Apache-2.0": {"MIT", "Apache-2.0"},
        "# SPDX-License-Identifier: CC-BY-SA-4.0": {"CC-BY-SA-4.0"},
        "/* SPDX-License-Identifier: MIT-0 */": {"MIT-0"},
        "# spdx-license-identifier: mit AND BSD-3-Clause": {"MIT", "BSD"},
        "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR (Zlib AND EPL-2.0).": {"GPL-2.0", "Zlib", "EPL-2.0"},
        "# SPDX-License-Identifier:\n# SPDX-License-Identifier: ISC, SPDX-License-Identifier: GPL-3.0+": {"ISC", "GPL-3.0"},
        "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": {"GPL-3.0"},
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": {"LGPL-3.0"},
        "(See accompanying file or distributed under the Boost Software License, Version 1.0.)": {"BSL-1.0"},
    }
    found = {i: set() for i in range(len(texts))}
    for r in license_scan.scan_licenses(table(spark, [f"{prose(9, 20)}\n{t} {prose(8, 20)}" for t in texts]), license_scan.notices(spark)).collect():
        found[r.doc_id].add(r.license)
    assert list(found.values()) == list(texts.values())


def test_license_matches_equal_direct_containment(spark):
    def runs(text):
        words = [word for word in re.split(r"[\W_]+", text.lower()) if word]
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    # Made-up texts: parts of notices, with a word changed here and there.
    draw, long_ones = random.Random(3), [notice for notice in license_scan.NOTICES if runs(notice[2])]
    texts = []
    for i in range(150):
        words = draw.choice(long_ones)[2].split()
        words = words[draw.choice([0, 0, 1, 2]) :]
        if draw.random() < 0.4:
            words[draw.randrange(len(words))] = "other"
        texts.append(f"{prose(i, 12)} {' '.join(words)} {prose(i + 1, 12)}")
    expected = set()
    for i, text in enumerate(texts):
        held = [(family, len(runs(text) & runs(notice)) / len(runs(notice)), name) for name, family, notice in long_ones]
        best = {family: max(share for f, share, _ in held if f == family) for family, _, _ in held}
        expected |= {(i, name, share) for family, share, name in held if share >= 0.8 and share == best[family]}
    found = license_scan.scan_licenses(table(spark, texts), license_scan.notices(spark, long_ones)).collect()
    assert {(r.doc_id, r.license, r.containment) for r in found} == expected
    assert 30 < len({i for i, _, _ in expected}) < 150


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "http://e.org/ö", "<p>é</p>"), (3, None, "<p>é</p>"), (7, "u", None), (9, "v", ""), (1, "w", "P*M\x18\0\0\0\0" * 9)]
    path = str(tmp_path / "warc")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in read_archives(spark, path).collect()}
    assert found == {
        5: ("revisit", 3, 9), 3: ("response", None, 9), 7: ("response", None, 0), 9: ("revisit", 7, 0), 1: ("response", None, 72),
    }
    record = warc_record(1, "u", b"body")
    assert parse_record(record)["payload"] == b"body"
    with pytest.raises(ValueError):
        parse_record(record.replace(b"body", b"bod"))


def test_every_archive_has_a_dictionary_and_a_limit(spark, tmp_path):
    rows = [(i, f"u{i}", f"<p>{prose(i % 40, 200)}</p>") for i in range(100)]
    path = str(tmp_path / "warc")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), path, pages_per_archive=7)
    archives = [file.read_bytes() for file in (tmp_path / "warc").glob("part-*")]
    assert all(archive.startswith(DICTIONARY_MAGIC) and len(list(archive_records(archive))) <= 7 for archive in archives)
    found = {r.page_id: r for r in read_archives(spark, path).collect()}
    for page_id, _, html in rows:
        first = page_id % 40
        response = found[first]
        assert response.payload.decode() == html and response.record_type == "response"
        assert (found[page_id].record_type, found[page_id].refers_to) == (("response", None) if page_id == first else ("revisit", first))


def test_the_dictionary_sample_is_small_for_many_partitions(spark):
    # 300 partitions with a different large page each, and one page that is everywhere.
    pages = spark.range(600, numPartitions=300).selectExpr("if(id % 2 = 0, repeat(concat('<p>', id, '</p>'), 4000), repeat('same', 5000)) html")
    assert len(train_dictionary(pages)) <= 32_768


def test_nearest_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(200, 8)).round(2).tolist()
    vectors[40] = vectors[41] = vectors[60] = vectors[0]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (None, vectors[1]), (904, [1.0])]
    df = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>")
    x = np.array(vectors, np.float32).astype(float)
    found = {}
    for r in nearest_neighbours(df, df.vec_id % 20 == 0, k=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    for q in range(0, 200, 20):
        scores = (x @ x[q]).round(9)
        order = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:5]
        assert [v for _, v in sorted(found[q])] == order
    assert nearest_neighbours(df.limit(0), df.vec_id % 20 == 0).count() == 0


def test_large_forests_find_nine_in_ten():
    draw, n = np.random.default_rng(4), 300_000
    x = draw.normal(size=(n, 64)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    asked = np.arange(100)
    scores = x[asked] @ x.T
    scores[asked, asked] = -1
    nearest = np.argpartition(-scores, 20, axis=1)[:, :20]
    trees, enough = forest_size(n, 20)
    found = np.zeros(nearest.shape, bool)
    for _ in range(trees):
        planes = draw.normal(size=(64, 64)).astype(np.float32)
        strings = np.packbits(x @ planes > 0, axis=1).view(">u8").astype(np.uint64).ravel()
        order = np.argsort(strings)
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        low, high = ranges_seen(strings[order], strings[asked], enough)
        found |= (place[nearest] >= low[:, None]) & (place[nearest] < high[:, None])
    assert found.mean() >= 0.9


def test_empty_tables(spark):
    docs = table(spark, ["x"]).limit(0)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert near_duplicates.near_duplicate_classes(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0
    assert packing.pack_documents(docs, vocabulary).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert license_scan.scan_licenses(docs, license_scan.notices(spark)).count() == 0
    assert personal_data.fit_span_classifier(docs).accepted == frozenset()
