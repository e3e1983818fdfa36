"""License notices in texts, found by MinHash and confirmed by exact containment.

Words are compared in lower case without punctuation, in runs of five; a notice
of fewer than five words is one run, looked for at every place of a text. Overlapping windows of four runs are
hashed in 20 bands of one value each. Any run that a text shares with a notice
lies in two windows, and each of them meets a window of the notice in some band
with a probability of at least 0.996, so a contained notice is missed less than
once in 50,000. A retrieved notice counts if the text holds at least 0.8 of its
runs.

Licenses can also be declared by ``SPDX-License-Identifier:`` and an expression
such as ``MIT AND (Apache-2.0 OR BSD-3-Clause)``. Each license named there counts,
known or not; exceptions (after ``WITH``) don't.

Everything is built-in column expressions. Texts that share no run with any
notice leave before the windows are made, which loses nothing. Null and empty
texts match nothing; repeated rows give repeated matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm.license_notices import NOTICES, SPDX_NAMES
from stockpile.llm.storage import saved

WORDS = 5
WINDOW, STEP = 4, 2
BANDS = 20
CONTAINMENT = 0.8
_SPDX_TAG = "(?i)SPDX-License-Identifier:"
_BREAK = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BREAK), lambda word: word != "")


def _runs(words: Column) -> Column:
    starts = F.when(F.size(words) >= WORDS, F.sequence(F.lit(0), F.size(words) - WORDS)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WORDS))))


def _phrase(words: Column) -> Column:
    """The words between single spaces, so that whole words can be looked for."""
    return F.concat(F.lit(" "), F.concat_ws(" ", words), F.lit(" "))


def runs_of(text: Column, phrases: list[str]) -> Column:
    """Hashes of all runs of five words of ``text``, and of the shorter ``phrases`` that it holds."""

    def runs(words: Column) -> Column:
        if not phrases:
            return _runs(words)
        known = F.array(*map(F.lit, phrases))
        held = F.flatten(F.transform(F.array(_phrase(words)), lambda whole: F.filter(known, lambda phrase: F.contains(whole, phrase))))
        return F.concat(_runs(words), F.transform(held, lambda phrase: F.xxhash64(phrase)))

    # As a lambda's argument the words are made once per text, not once per run.
    return F.flatten(F.transform(F.array(_words(text)), runs))


def declared_licenses(text: Column) -> Column:
    """The licenses named in the SPDX expressions of ``text``, without the suffixes for later versions."""
    parts = F.split(F.coalesce(text, F.lit("")), _SPDX_TAG)
    lines = F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.regexp_extract(part, r"^[^\r\n]*", 0))
    tokens = F.transform(lines, lambda line: F.filter(F.split(line, r"[\s()]+"), lambda token: token != ""))

    def named(tokens: Column) -> Column:
        """Every second token, up to the first place where an operator should stand and doesn't."""

        def stands(i: Column, *operators: str) -> Column:
            return F.coalesce(F.get(tokens, i).isin(*operators), F.lit(False))

        places = F.sequence(F.lit(0), F.size(tokens) + 1)
        end = F.array_min(F.filter(places, lambda i: (i % 2 == 1) & ~stands(i, "AND", "OR", "WITH")))
        return F.filter(tokens, lambda token, i: (i % 2 == 0) & (i < end) & ~stands(i - 1, "WITH"))

    def name(token: Column) -> Column:
        identifier = F.regexp_replace(F.regexp_extract(token, r"^[A-Za-z0-9.:+-]+", 0), r"[.:+-]+$", "")
        return F.regexp_replace(identifier, "-(only|or-later)$", "")

    names = F.array_distinct(F.filter(F.transform(F.flatten(F.transform(tokens, named)), name), lambda one: one != ""))
    known = {**{license: license for license, _, _ in NOTICES}, **SPDX_NAMES}
    usual = F.create_map(*(F.lit(x) for identifier, license in known.items() for x in (identifier.lower(), license)))
    return F.transform(names, lambda one: F.coalesce(usual[F.lower(one)], one))


def _banded(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per window and band, with the smallest hash that the band gives to the window's runs."""
    windows = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("runs") - 1, F.lit(0)), F.lit(STEP)), lambda i: F.slice("runs", i + 1, WINDOW)
    )

    def least(band: int) -> Column:
        return F.array_min(F.transform("window", lambda run: F.xxhash64(run, F.lit(band))))

    banded = F.posexplode(F.array(*map(least, range(BANDS)))).alias("band", "least")
    return texts.select(*keep, F.explode(windows).alias("window")).select(*keep, banded)


def notices(spark: SparkSession, rows: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """``notice_id, license, family, phrase, runs`` of the known notices; only those of fewer than five words have a ``phrase``."""
    numbered = [(i, *row) for i, row in enumerate(rows)]
    known = spark.createDataFrame(numbered, "notice_id int, license string, family string, text string")
    words = _words(F.col("text"))
    phrase = F.when(F.size(words).between(1, WORDS - 1), _phrase(words))
    runs = F.when(phrase.isNull(), F.array_distinct(_runs(words))).otherwise(F.array(F.xxhash64(phrase)))
    return known.select("notice_id", "license", "family", phrase.alias("phrase"), runs.alias("runs"))


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, license, containment`` of every notice that a document holds, the best of each family, and of every license it declares."""
    known = F.broadcast(known)  # a fixed list
    rows = known.select("phrase", "runs").collect()
    phrases = sorted({row.phrase for row in rows if row.phrase})
    known_runs = F.array(*(F.lit(run) for run in sorted({run for row in rows for run in row.runs})))
    candidates = (
        documents.select("doc_id", F.array_distinct(runs_of(F.col("text"), phrases)).alias("runs"), declared_licenses(F.col("text")).alias("declared"))
        .where(F.arrays_overlap("runs", known_runs) | (F.size("declared") > 0))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "runs", "declared")
    )
    candidates = saved(candidates, "license-candidates")
    found = (
        _banded(candidates, "row").join(F.broadcast(_banded(known, "notice_id").distinct()), ["band", "least"])
        .select("row", "notice_id").distinct()
    )
    share = F.size(F.array_intersect("runs", "notice_runs")) / F.size("notice_runs")
    confirmed = (
        candidates.join(found, "row").join(known.withColumnRenamed("runs", "notice_runs"), "notice_id")
        .select("row", "doc_id", "license", "family", share.alias("containment"))
        .where(F.col("containment") >= CONTAINMENT)
    )
    best = confirmed.groupBy("row", "family").agg(F.max("containment").alias("containment"))
    declared = candidates.select("row", "doc_id", F.explode("declared").alias("license"), F.lit(1.0).alias("containment"))
    noticed = confirmed.join(best, ["row", "family", "containment"]).select("row", "doc_id", "license", "containment")
    return (
        noticed.unionByName(declared).groupBy("row", "doc_id", "license")
        .agg(F.max("containment").alias("containment")).drop("row")
    )
