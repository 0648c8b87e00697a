"""The corpus jobs over one folder of parquet tables, with production parameters.

Each function takes a ``SparkSession`` and the folder that holds the tables, and
returns one DataFrame over all their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centwise.llm.decontamination import find_benchmark_text
from centwise.llm.fuzzy_lines import drop_similar_lines
from centwise.llm.hard_negatives import mine_hard_negatives
from centwise.llm.infill import fill_in_middle, original_text
from centwise.llm.jaccard_join import jaccard_components
from centwise.llm.mixing import first_places
from centwise.llm.neighbours import search, usable_vectors
from centwise.llm.quality import score_quality, train
from centwise.llm.repeated_passages import remove_repeats
from centwise.llm.secret_scan import LITERAL, PATTERNS, find_secrets
from centwise.llm.sharding import shard_rows
from centwise.sources.tables import read_table


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts, with size and checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = shard_rows(docs, ["doc_id", "text_crc32", "size"], 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, those inside any 10-word run of a benchmark item, and the items found."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Schedules for every source: average weights 1, 2, 3, repeating in name order, null last.

    Odd places fall to half their first weight over the training run and even
    places double it.
    """
    sources = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    average = (place % 3 + 1).cast("double")
    falls = place % 2 == 0
    return sources.select(
        "source",
        (average * F.when(falls, 4 / 3).otherwise(2 / 3)).alias("start_weight"),
        (average * F.when(falls, 2 / 3).otherwise(4 / 3)).alias("end_weight"),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """A mix that gives sources weights 1, 2, 3, repeating: each document's words in it and its place there."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    mixed = first_places(docs, source_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "first_position", "first_place")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights = train(docs, read_table(spark, tables, "labels").where(~held_out))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 nearest vectors found for every vector whose id is divisible by 100."""
    vectors = usable_vectors(read_table(spark, tables, "embeddings")).checkpoint()
    return search(vectors, vectors.where("vec_id % 100 = 0"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80% of their five-word shingles."""
    return jaccard_components(read_table(spark, tables, "documents").select("doc_id", "text"))


def distinct_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without lines that are nearly the same as an earlier line."""
    return drop_similar_lines(read_table(spark, tables, "documents").select("doc_id", "text"))


def unrepeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without 100-byte strings that stand earlier in the corpus."""
    found = remove_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 100.

    Labels of ids divisible by 7 count as the next label, so that close vectors of other labels exist.
    """
    table = read_table(spark, tables, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table.withColumn("label", moved), table.where("vec_id % 100 = 0"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    found = find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [counted(kind) for kind, *_ in PATTERNS]
    by_pattern = F.filter("secrets", lambda s: s["kind"] != LITERAL)
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def infilled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in fill-in-the-middle form, with digests of the output and of the text restored from it."""
    made = fill_in_middle(read_table(spark, tables, "documents").select("doc_id", "text"))
    restored = original_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
