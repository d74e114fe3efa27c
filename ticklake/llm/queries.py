"""Whole jobs over a data folder: read its tables, apply an operator, return the full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm import (
    contamination, cover_tree, licenses, line_runs, near_duplicates, order_minhash, packing, quality, sharding, url_rules, warc,
)
from ticklake.session import new_run_dir, stage

#: Which parts of which hosts are crawled.
URL_RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC records, read the archives back, one row per capture."""
    path = new_run_dir(spark, "warc")
    warc.write_captures(_table(spark, data_dir, "pages"), path, "page_id", "url", "html")
    captures = warc.assemble_captures(warc.read_records(spark, path))
    length = F.regexp_extract("response.http_headers", r"(?i)content-length: (\d+)", 1).cast("long")
    page = lambda uri: F.regexp_extract(uri, "<urn:capture:(-?[0-9]+):", 1).try_cast("long")
    return captures.select(
        page("capture_id").alias("page_id"),
        F.when(F.col("type") == "revisit", length).otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.substring_index("response.payload_digest", ":", -1))
        .otherwise(F.col("response.payload_sha256")).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "target_uri",
        F.substring_index(F.trim(F.regexp_replace("metadata.content", r"\s+", " ")), " ", -1).alias("metadata_page_id"),
    )


def clean_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without line runs that an earlier one holds, and what was removed."""
    return line_runs.delete_repeated_runs(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, with its number of links."""
    return near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the allow and block lists on every page's URL."""
    judged = url_rules.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def _with_next(documents: DataFrame) -> DataFrame:
    """Add next_id: the next smaller doc_id, or the largest for the smallest one.

    Ids are range-partitioned, so neighbours share a partition except at its ends, where the
    few partitions' own bounds decide.
    """
    ids = documents.select("doc_id", (F.char_length(F.coalesce("text", F.lit(""))) / 3).cast("long").alias("cut"))
    ids = stage(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "document_ids")
    parts = ids.groupBy("part").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    top = parts.agg(F.max("high").alias("top"))
    ends = parts.crossJoin(top).select("part", F.coalesce(F.lag("high").over(Window.orderBy("part")), "top").alias("before"))
    inside = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ids.withColumn("inside", inside).join(stage(ends, "id_ranges"), "part").select("doc_id", "cut", F.coalesce("inside", "before").alias("next_id"))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the last third replaced.

    The replacement is the beginning of the next document in descending order of ids. The likeness
    to the edited text and to that next document shows how fingerprints follow edits.
    """
    documents = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    nearby = stage(_with_next(documents), "next_documents")
    printed = order_minhash.add_fingerprint(documents, "text", "print")
    printed = stage(printed.select("doc_id", "print"), "fingerprints")
    # Both joins read one shuffle of the texts; of the next text only what the edit takes travels on.
    wanted = nearby.select(F.col("doc_id").alias("edits"), F.col("next_id").alias("doc_id"), "cut")
    new = F.expr("substring(text, 1, cast(cut as int))").alias("new")
    begun = documents.join(wanted.hint("merge"), "doc_id").select(F.col("edits").alias("doc_id"), F.col("doc_id").alias("next_id"), "cut", new)
    edited = documents.join(begun.hint("merge"), "doc_id").withColumn("n_chars", F.char_length("text").cast("long"))
    edited = edited.withColumn("edited", F.concat(F.expr("substring(text, 1, cast(n_chars - cut as int))"), "new"))
    edited = edited.select("doc_id", "next_id", "n_chars", "edited", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    edited = order_minhash.add_fingerprint(edited, "edited", "edited_print").drop("edited")
    other = printed.select(F.col("doc_id").alias("next_id"), F.col("print").alias("next_print"))
    return edited.join(printed, "doc_id").join(other, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", order_minhash.as_text("print").alias("fingerprint"),
        order_minhash.as_text("edited_print").alias("edited_fingerprint"),
        order_minhash.likeness("print", "edited_print").alias("near_edited"),
        order_minhash.likeness("print", "next_print").alias("near_next"),
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    scanned = licenses.scan_licenses(_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    return quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards with equal row counts that keep documents with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("same_text"),
    )
    return sharding.shard_documents(documents, "same_text").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the share of each that they hold."""
    return contamination.find_contained(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of 1024, piece by piece."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), packing.read_vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return cover_tree.group_near_vectors(_table(spark, data_dir, "embeddings"))
