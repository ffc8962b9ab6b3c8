"""Corpus queries over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Each function takes (spark, tables_dir) and applies one operator with its
production parameters to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import (
    exact_dedup,
    language_model,
    near_dedup,
    neighbour_graph,
    packing,
    pseudonyms,
    quality,
    repeated_lines,
    repeated_passages,
    subword,
    web_archive,
)
from cohortspark.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key of the pseudonyms: the session setting ``spark.cohortspark.pseudonymKey``.

    Without the setting the key is a public one; pseudonyms then link equal
    values but protect nothing against someone who knows this code.
    """
    return spark.conf.get("spark.cohortspark.pseudonymKey", "cohortspark").encode()


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_dedup.near_copies(_table(spark, tables_dir, "documents"))


def subword_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's subword ids and of the text that they decode to."""
    return subword.encode_texts(_table(spark, tables_dir, "documents"), subword.load_model(), with_texts=False)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of each kind."""
    return pseudonyms.pseudonymise_texts(_table(spark, tables_dir, "documents"), pseudonym_key(spark))


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document is like those labelled good and not toxic than like the rest."""
    good = _table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return language_model.score(_table(spark, tables_dir, "documents"), good)


def repeated_passage_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of documents before it."""
    return repeated_passages.without_repeats(_table(spark, tables_dir, "documents"), with_texts=False)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from web archives through their capture index."""
    return web_archive.archive_and_read(_table(spark, tables_dir, "pages"), scratch_path(spark, "archive"), with_payload=False)


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    return exact_dedup.copies(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, low-quality probability and verdict of every document."""
    docs = _table(spark, tables_dir, "documents")
    found = quality.assess(docs, quality.fit(docs, _table(spark, tables_dir, "labels")))
    return found.select("doc_id", *quality.COUNTS, "base_failed", "kept", F.col("low_quality"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), packing.load_tokenizer())


def repeated_line_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without runs of lines that occur at an earlier place."""
    return repeated_lines.without_repeated_lines(_table(spark, tables_dir, "documents"))


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors found for every fiftieth vector."""
    return neighbour_graph.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
