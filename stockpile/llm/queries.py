"""The text operators applied to the tables of one data folder.

Each function takes a session and the folder, reads whole tables and returns
one row per document, page, piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.llm import license_scan, mixing, packing, personal_data, quality, token_counts, web_archive
from stockpile.llm.hash_forest import nearest_neighbours
from stockpile.llm.lexical_search import search_documents
from stockpile.llm.near_duplicates import near_duplicate_classes
from stockpile.llm.repeated_passages import remove_repeated_passages
from stockpile.llm.simhash import simhash_components
from stockpile.llm.text import bound_batches
from stockpile.session import new_work_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    documents = _table(spark, base_dir, "documents")
    sample = quality.labelled_sample(documents, _table(spark, base_dir, "labels"))
    judged = quality.judge_quality(documents.select("doc_id", "text"), quality.fit_quality_model(sample))
    return judged.drop("text")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, base_dir, "documents"), vocabulary)


def token_counts_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), vocabulary)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    return mixing.mix_sources(_table(spark, base_dir, "documents")).drop("key")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    documents = _table(spark, base_dir, "documents")
    return personal_data.find_personal_data(documents, personal_data.fit_span_classifier(documents))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as its record in the web archives tells, after writing them and reading them back."""
    path = f"{new_work_dir(spark, 'archives')}/warc"
    web_archive.write_archives(_table(spark, base_dir, "pages"), path)
    return web_archive.read_archives(spark, path, with_payload=False)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The license notices that documents hold."""
    return license_scan.scan_licenses(_table(spark, base_dir, "documents"), license_scan.notices(spark))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is left without the passages of earlier ones."""
    return remove_repeated_passages(_table(spark, base_dir, "documents")).drop("kept")


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group that close fingerprints link it to."""
    return simhash_components(_table(spark, base_dir, "documents"))
