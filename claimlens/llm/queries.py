"""Corpus jobs: each takes a session and a folder of tables and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (decontamination, hilbert_shards, lexical_search, license_scan, passage_dedup, personal_data, quality_classifier, quality_rules,
                           shingle_join, source_mix, token_files, toxicity, whitening)
from claimlens.llm.tables import read_table

SHARDS = 16
END_ID = 2


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def hilbert_ordered_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16, in runs of a Hilbert curve of equal bytes."""
    docs = read_table(spark, data_dir, "documents")
    return hilbert_shards.shard_by_curve(docs, SHARDS).withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of sources by weight takes from every document."""
    planned = source_mix.planned_copies(read_table(spark, data_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def judged_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, broken rules and verdict."""
    ledger = quality_rules.rule_ledger(read_table(spark, data_dir, "documents"))
    return quality_rules.apply_policy(ledger, "web-1").withColumn("base_failed", quality_rules.breaks("base-1"))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each lies."""
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), default_tokenizer(), END_ID)
    return token_files.read_documents(files)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies by 4-word shingles, at 85 %."""
    return shingle_join.similar_groups(read_table(spark, data_dir, "documents"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat."""
    left = passage_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def scored_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by two co-trained views, and whether it is kept."""
    scored = quality_classifier.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def scored_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; a fifth of all ids is never learnt from."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out), ~held_out)
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in documents: one row for each document and item."""
    return decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the eight leading components of all, and how white the result is."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(vectors)
    white = whitening.whiten(vectors, model)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.values]).cast("array<double>")
    return (white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.expr("try_cast(deviation as long)").alias("deviation"),
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(whitening.identity_error(white)).alias("identity_error")))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has personal data: counts and digest of strict forms, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def times(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(times, personal_data.KINDS), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
