"""From raw documents to shuffled training shards, in five Spark stages.

Each stage gets everything the one before it kept. Its result is written to the
shared folder and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centwise.llm.decontamination import remove_benchmark_text
from centwise.llm.jaccard_join import keep_one_of_each
from centwise.llm.linking import written
from centwise.llm.mixing import training_order
from centwise.llm.quality import score_quality, train
from centwise.llm.queries import source_weights
from centwise.llm.sharding import shard_rows
from centwise.llm.text import column
from centwise.sources.tables import read_table

#: Documents whose chance of good quality is lower are dropped.
LEAST_QUALITY = 0.3
SHARDS = 64
#: Parts of the training run inside which rows are shuffled; from part to part the mix follows its schedule.
STRETCHES = 100


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that a classifier learned from the labels table rejects."""
    scored = score_quality(docs, train(docs, read_table(spark, tables, "labels")))
    return scored.where(F.col("score") >= LEAST_QUALITY).select(*[column(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold ten words in a row of a benchmark item."""
    return remove_benchmark_text(docs, read_table(spark, tables, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source to its share of words, in training order; a document can be taken up to three times."""
    return training_order(docs, source_weights(docs))


def sharded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give every row its shard and its slot there; shards read side by side, slot by slot, keep the mix's schedule."""
    return shard_rows(docs, ["training_position", "doc_id"], SHARDS, stretches=STRETCHES)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table after all stages."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name)
    return docs
