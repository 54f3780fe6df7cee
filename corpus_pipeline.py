"""Prepare a text corpus for training, from raw documents to token ids.

Each stage takes ``(spark, docs, folder)`` and returns a table that the next
one works on: poor texts go, then lines that many documents share, then
near-duplicates; what is left is mixed to the sources' target weights and
encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import byte_bpe, kneser_ney, line_dedup, mixing, simhash
from basketflow.llm.text import read_table
from basketflow.operators.ranking import freeze


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity under a model of trusted text is normal for their language."""
    judged = kneser_ney.score_quality(docs, read_table(spark, folder, "labels"))
    return docs.join(judged.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines found in ten or more of them."""
    cleaned = line_dedup.drop_shared_lines(docs, line_dedup.update_index(None, docs))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with token ids in place of their text."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks())


STAGES = [
    ("text quality", keep_good_texts),
    ("shared lines", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each but the last is written to the checkpoint folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = freeze(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
