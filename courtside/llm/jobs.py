"""The operators applied to landed tables: every job takes (spark, folder) and returns one row per input row."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import decontamination, extraction, infilling, licenses, masked_lm, negatives, pieces, private_data, quality_model, quality_rules, shingle_join, simhash, toxicity


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it, whatever folder they start in.

    Executors on other machines need the package installed, or shipped with ``--py-files``.
    """
    root = str(Path(__file__).resolve().parents[2])
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    find_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A serialized SentencePiece model from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pieces.encode(docs, piece_model(), drop=("text",)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document, and the smallest document id of its group of near duplicates."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least half the words of a benchmark test, with the share that they hold."""
    return decontamination.leaked_tests(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_network(spark: SparkSession, folder: str, toxic: int = 1500, clean: int = 3000) -> toxicity.Network:
    """A network trained on up to so many toxic and clean labelled documents, none of them held out."""
    labels = _table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id"), 3, 1))
    docs = _table(spark, folder, "documents")
    return toxicity.train(*toxicity.labelled_sample(docs, labels, "toxic", {1: toxic, 0: clean}))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, judged by a network that never saw the labels of the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_network(spark, folder), drop=("text",)).select(
        "doc_id", toxicity.held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, judged by a model that never saw the labels of the held-out fifth."""
    held_out = toxicity.held_out(F.col("doc_id"), 5, 0)
    scored = quality_model.score_quality(_table(spark, folder, "documents"),
                                         _table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of all of them."""
    docs = _table(spark, folder, "documents")
    return masked_lm.score(docs, masked_lm.train(docs))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document names, with the places of the plain license phrases."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    plain = F.filter("statements", lambda s: s["phrase"])
    label = lambda column: F.array_join(F.sort_array(F.array_distinct(column["label"])), ",")
    return licenses.license_statements(docs, drop=("text",)).select(
        "doc_id", "n_words", F.size(plain).cast("long").alias("n_base"),
        F.array_min(plain["start"]).alias("first_word"), F.array_max(plain["start"]).alias("last_word"),
        label(plain).alias("base_labels"), label(F.col("statements")).alias("labels"),
        F.coalesce(F.array_max(F.col("statements")["confidence"]), F.lit(0.0)).alias("score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return extraction.main_text(pages, extraction.train()).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules of every document, and whether the document is kept."""
    return quality_rules.check_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of personal data in every document, and where they stand."""
    found = private_data.personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, private_data.KINDS), F.sha2(joined("base_spans"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-the-middle form of every document, with digests of its text and of the text restored from it."""
    made = infilling.fill_in_middle(_table(spark, folder, "documents"))
    return infilling.digests(made).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                                          "restored_sha256")


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with a label in seven moved on by one."""
    vectors = _table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sharing nine tenths of their three-word shingles, with the smallest id of each group."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"), width=3, percent=90)
