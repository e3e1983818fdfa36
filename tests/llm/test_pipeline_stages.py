"""Pipeline stages keep what documents bring along, on made-up texts."""

import random

import pytest

import corpus_pipeline

OWN = "doc_id long, text string, source string, lang string, n_chars long, key string, copies string, score string, kept string, n_words string"


def text(draw, words=120):
    return " ".join("".join(draw.choices("aeioklmnrst", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(9)
    texts = [None, "", "short", *[text(draw) for _ in range(40)]]
    texts.append(texts[5])
    rows = [(i, t, "ab"[i % 2], "en", len(t or ""), f"key {i}", "c", "s", "k", "w") for i, t in enumerate(texts)]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, OWN).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(3, 20)], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_own_columns_pass_through_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        rows = docs.collect()
        assert docs.columns == list(before[0].asDict()) and rows
        for row in rows:
            assert (row.key, row.copies, row.score, row.kept, row.n_words) == (f"key {row.doc_id}", "c", "s", "k", "w")
        assert not {0, 1, 2} & {row.doc_id for row in rows}  # without enough words


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert stage(spark, docs, folder).isEmpty()
