"""Prepare a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the
columns of ``documents``; the last one packs them into token sequences. ``run`` writes every
stage's result as Parquet and hands the stored table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontaminate, jobs, line_dedup, packing, shingle_join, toxicity
from touchline.llm.store import materialise, read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = jobs.toxicity_model(spark, sf_dir)
    return toxicity.score(docs, model, "_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one already has."""
    cut = line_dedup.delete_repeated_runs(docs)
    return cut.withColumn("n_chars", F.when(F.col("lines_deleted") > 0, F.length("text").cast("long"))
                          .otherwise(F.col("n_chars"))).drop("lines_deleted")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once if it was delivered
    several times."""
    later = shingle_join.similar_groups(docs).where("doc != component").select(F.col("doc").alias("doc_id"))
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_leaks(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    return packing.pack(packing.tokenize_and_cut(docs, "doc_id", jobs.tokenizer_path(), end_id=2))


STAGES = [
    ("toxicity", drop_toxic),
    ("line-dedup", drop_repeated_lines),
    ("near-copies", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of the table folder ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
