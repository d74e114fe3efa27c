"""Turn raw documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import contamination, line_runs, near_duplicates, packing, quality
from ticklake.session import new_run_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id isn't among the rejected; these grow with the corpus, so none is broadcast."""
    return docs.join(rejected.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts. Rows without an id are scored by no one and stay."""
    scored = quality.score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, scored.where("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without line runs that earlier ones hold; those of which nothing is left go."""
    cleaned = line_runs.delete_repeated_runs(docs).where("text IS NULL OR text != '' OR size(removed) = 0")
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class. Rows without an id stay."""
    later = near_duplicates.group_near_duplicates(docs).where("doc_id != class_id")
    return _without(docs, later)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contamination.find_contained(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, found)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences for training: the pieces of each document and where they stand."""
    return packing.pack_documents(docs, packing.read_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
