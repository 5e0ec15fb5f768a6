"""Turn a table of raw documents into token ids for training, in stages that are each written as Parquet.

    python -c "import corpus_pipeline, courtside.session as s; corpus_pipeline.run(s.build_session(), '/data/landed')"

Every stage works on all that the one before kept: toxic documents go, of near duplicates one stays, documents
that hold benchmark tests go, personal data are masked, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import decontamination, jobs, pieces, private_data, simhash, toxicity
from courtside.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labels of ``folder``, scores below 0.7."""
    scored = toxicity.score(docs, jobs.toxicity_network(spark, folder), name="_toxicity")
    return scored.where("_toxicity < 0.7").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHashes of three-word shingles differ in at most three bits."""
    return simhash.one_of_each(docs, shingle=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold less than half of every benchmark test."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    leaks = decontamination.leaked_tests(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), doc_id="_row")
    return rows.join(leaks.select("_row").distinct(), "_row", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind in brackets in place of personal data, and ``n_chars`` counted anew."""
    masked = private_data.personal_data(docs, mask=True)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, and whether they decode to the very text."""
    coded = pieces.encode(docs, jobs.piece_model())
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; what they write lies in the shared checkpoint folder."""
    jobs.find_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
