"""Each operator over a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import byte_bpe as bpe
from basketflow.llm import licenses as license_scan
from basketflow.llm import secrets as secret_scan
from basketflow.llm import (
    context_tree,
    exact_dedup,
    kneser_ney,
    line_dedup,
    mixing,
    nearest,
    phrase_index,
    simhash,
)
from basketflow.llm.text import read_table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from each document."""
    return mixing.words_taken(mixing.mix_sources(read_table(spark, folder, "documents"))).drop("key")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because ten or more documents have them, and what is left."""
    docs = read_table(spark, folder, "documents")
    cleaned = line_dedup.drop_shared_lines(docs, line_dedup.update_index(None, docs), report=True)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def context_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each text under a context-tree model and under word frequencies."""
    return context_tree.score_documents(read_table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether it is kept."""
    return kneser_ney.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document and digests of its token ids and of the text decoded from them."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    listed = encoded.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
    )
    return bpe.decode_documents(listed, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256")
    )


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    found = license_scan.scan_licenses(read_table(spark, folder, "documents"))
    starts = F.col("phrases.first_word")
    named = F.array_distinct(F.col("phrases.label"))
    quoted = F.col("spans.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.col("spans.covered")), F.lit(0.0)))
        .alias("score"),
        "spans",
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, as counts and spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: ~s["learned"])

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in secret_scan.KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat ten or more consecutive words of a benchmark item."""
    items = read_table(spark, folder, "benchmark")
    return phrase_index.contamination(read_table(spark, folder, "documents"), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
