"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the session, the documents that
the step before left, and the folder of tables; all but the last return
documents. ``run`` applies them, writing every step's result to shared storage
before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm import mixing, near_duplicates, packing, personal_data, quality
from stockpile.llm.storage import saved
from stockpile.llm.text import bound_batches


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and the trees fitted to the folder's labels."""
    bound_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit_quality_model(quality.labelled_sample(docs, labels))
    # The documents' own columns get other names meanwhile, so that none is taken for a statistic.
    own = [name if name == "text" else f"own_{i}" for i, name in enumerate(docs.columns)]
    return quality.judge_quality(docs.toDF(*own), model).where("kept").select(*own).toDF(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near-duplicates."""
    bound_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with addresses and numbers of persons replaced by their kind."""
    bound_batches(spark)
    hidden = personal_data.redact_personal_data(docs, personal_data.fit_span_classifier(docs))
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target shares of words."""
    return mixing.repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    bound_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mix", mix_to_weights),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
