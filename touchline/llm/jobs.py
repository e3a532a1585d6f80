"""Corpus jobs over a table folder: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import attention_lm, decontaminate, fingerprints, language, line_dedup, packing, periodic_runs, shingle_join, shuffling, spelling, toxicity, unigrams, vector_index, warc
from touchline.llm.store import key_bucket, materialise, read
from touchline.session import work_path

CAPTURED_AT = "2026-01-10T00:00:00Z"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record, each distinct payload stored once, and list
    the records read back from the archive."""
    path = work_path(spark, "corpus", "archive")
    pages = read(spark, root, "pages")
    warc.write_archive(
        pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
                     F.encode("html", "utf-8").alias("payload")), path, CAPTURED_AT)
    return warc.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "uri")


def shuffle_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Deal all documents, texts included, at random into shards whose row counts differ by one at
    most, and list what each slot holds."""
    shuffled = shuffling.shuffle_into_shards(read(spark, root, "documents"), shards)
    return shuffled.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Model:
    """Learned from the labelled documents outside the held-out fifth."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    labels = read(spark, root, "labels").select("doc_id", F.col("toxic").alias("label"))
    learned = documents.where(key_bucket("doc_id", 5) != 0).join(labels, "doc_id")
    return toxicity.fit(learned, "doc_id")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out fifth."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    return toxicity.score(documents, toxicity_model(spark, root)).select(
        "doc_id", (key_bucket("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned without the held-out quarter."""
    documents = read(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = key_bucket("doc_id", 4) == 2
    model = language.fit(documents.where(~held_out), "doc_id")
    return language.identify(documents.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in token sequences of 4096, one row for each piece of a document."""
    documents = read(spark, root, "documents")
    pieces = packing.tokenize_and_cut(documents, "doc_id", tokenizer_path(), end_id=2)
    return packing.pack(pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    vectors = vector_index.usable_vectors(read(spark, root, "embeddings"), "vec_id", "embedding")
    queries = vectors.where(F.col("id") % 50 == 0)
    return vector_index.search(vectors, queries, vector_index.fit(vectors), k=5)


def delete_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document already has."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    return line_dedup.delete_repeated_runs(documents)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it is there."""
    return decontaminate.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near copies."""
    return shingle_join.similar_groups(read(spark, root, "documents")).select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under the attention model and under word
    frequencies, both learned without the held-out seventh."""
    documents = read(spark, root, "documents").select("doc_id", "text", (key_bucket("doc_id", 7) != 2).alias("trains"))
    encoded = materialise(attention_lm.encode(documents, "doc_id", "trains", tokenizer_path()), "token-ids")
    model = attention_lm.fit(encoded, ids=49_408, end_id=49_407)
    return join_scores(unigrams.unigram_scores(documents, "doc_id", "trains"), attention_lm.score(encoded, model)).select(
        F.col("doc").alias("doc_id"), (key_bucket("doc", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        "train_tokens", "base_score", "score")


def join_scores(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Every one of ``rows`` with the score of its text; keys may be null or repeated."""
    once = scores.groupBy(F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash")).agg(F.max("score").alias("score"))
    return rows.join(once, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_hash")))


def group_by_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash and its group of near copies."""
    return fingerprints.similar_groups(read(spark, root, "documents")).select(
        F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every document and its text without their repetitions, as digests to compare
    deliveries by, with the run of the most periods."""
    found = periodic_runs.collapse_runs(documents, "doc_id").withColumn("best", periodic_runs.strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        F.col("doc").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def group_spelling_variants(documents: DataFrame) -> DataFrame:
    """Every frequent enough word of the documents with its likely right spelling."""
    return spelling.spelling_variants(documents).select("word", "form", "root", "n", "n_near", "form_n")
