"""From raw documents to a mixed, tokenised training corpus.

Each stage takes the session, the documents that the stage before kept and the
folder with the other tables (labels, benchmark).  Its result is written as
Parquet and read again as the next stage's documents.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import decontamination, quality_classifier, queries, shingle_join, source_mix, token_files
from claimlens.llm.tables import read_table, row_key, stored
from claimlens.operators.joins import broadcast_if_small

# Rows of one number that may be broadcast.
BROADCAST_ROWS = 2_000_000


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the co-trained classifier takes for good."""
    scored = quality_classifier.score_quality(docs, read_table(spark, data_dir, "labels"))
    return scored.where("quality_score >= 0.5").select(docs.columns)


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without those whose ``row_key`` is in ``rows``; ids may be null or stand for several texts."""
    gone = broadcast_if_small(stored(rows.select(F.col("row").alias("_gone")).distinct(), "removed-rows"), BROADCAST_ROWS)
    return docs.join(gone, row_key() == gone["_gone"], "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id; repeated rows stay once.

    Documents without words are no copies of each other.
    """
    groups = stored(shingle_join.grouped_rows(docs, k=5, percent=80), "near-copies")
    repeated = stored(groups.groupBy("row").count().where("count > 1").select("row"), "repeated-rows")
    kept = without_rows(docs, groups.where("row != first_row").select("row").union(repeated))
    again = broadcast_if_small(repeated.join(groups.where("row = first_row").select("row").distinct(), "row"), BROADCAST_ROWS)
    once = docs.join(again, row_key() == again["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(once)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return without_rows(docs, decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned until the sources have their target weights."""
    return source_mix.mix_sources(docs)


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document lies in the token files that this stage writes."""
    return token_files.read_documents(token_files.write_token_files(docs, queries.default_tokenizer(), queries.END_ID))


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed),
    ("token files", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
