"""Exact deduplication of texts through a stream with lasting state.

Texts arrive as a stream of digests. For each digest, the state keeps the
smallest identifier, where that row came from and the number of rows so far. It
lives on disk (RocksDB) and never expires, so a later run over new rows still
knows every text seen before. Where a digest repeats, the full texts are
compared before rows count as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.config import run_dir, settings
from tickforge.llm import text as texts

# Keep state on disk, and let its many small files take only the space they use.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normal_text(text: str = "text"):
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Identifier, digest and origin of each row's text, without the text."""
    return docs.select(
        F.col(key).alias("doc_id"),
        F.sha2(normal_text(text), 256).alias("text_sha256"),
        F.input_file_name().alias("locator"),
    )


def register_texts(spark: SparkSession, path: str, schema: T.StructType, registry: str, checkpoint: str) -> None:
    """Bring the registry up to date with all digest files under ``path``.

    Each micro-batch appends, for every digest it touched, the smallest
    identifier, its locator and the count so far. A rerun after a failure goes on
    from the checkpoint and writes a repeated batch over itself.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "locator"))
    seen = (
        spark.readStream.schema(schema).parquet(path)
        .groupBy("text_sha256").agg(first.alias("first"), F.count("*").alias("group_size"))
        .select("text_sha256", F.col("first.doc_id").alias("keep_id"), F.col("first.locator").alias("locator"), "group_size")
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{registry}/batch={number}")

    with settings(spark, _STATE):
        query = seen.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()


def registered_texts(spark: SparkSession, registry: str) -> DataFrame:
    """The latest state of every digest: one row each."""
    kind = "text_sha256 string, keep_id long, locator string, group_size long, batch int"
    latest = F.max_by(F.struct("keep_id", "locator", "group_size"), "batch").alias("s")
    return spark.read.schema(kind).parquet(registry).groupBy("text_sha256").agg(latest).select("text_sha256", "s.*")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the identifier of the row that stays for its text.

    Returns ``doc_id``, ``keep_id`` (the smallest identifier of the group; null only if
    all are), ``group_size``, ``kept`` and ``text_sha256``. Null and blank-only texts are
    texts like any other: null equals the empty text. Rows that repeat both
    identifier and text are all marked as kept if their identifier is. If two different
    texts ever share a digest, the job stops, for no text may be lost.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-copies")
    marks = digests(docs, key, text)
    marks.write.parquet(f"{folder}/digests")
    marks = spark.read.schema(marks.schema).parquet(f"{folder}/digests")
    register_texts(spark, f"{folder}/digests", marks.schema, f"{folder}/registry", f"{folder}/checkpoint")
    known = registered_texts(spark, f"{folder}/registry")

    repeated = marks.join(known.where("group_size > 1").select("text_sha256"), "text_sha256").select(F.col("doc_id").alias("_id")).distinct()
    full = docs.select(F.col(key).alias("_id"), normal_text(text).alias("_text")).join(repeated.hint("shuffle_hash"), "_id")
    clash = full.groupBy(F.sha2("_text", 256).alias("d"), "_text").count().groupBy("d").count().where("count > 1")
    if not clash.isEmpty():
        raise ValueError("different texts share a SHA-256 digest")
    return marks.join(known, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, one for each text, with all their columns."""
    rows = texts.numbered(docs)
    key, text = (f"c{docs.columns.index(name)}" for name in (key, text))
    stay = find_copies(rows, key, text).where("kept").select("doc_id", "text_sha256").distinct()
    rows = rows.withColumn("digest", F.sha2(normal_text(text), 256))
    same = F.col(key).eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    found = rows.join(stay.hint("shuffle_hash"), same).dropDuplicates(["digest"])
    return found.select(*texts.named(found, docs.columns))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    return find_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
