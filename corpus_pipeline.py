"""Corpus preparation: from raw documents to sampled pieces for training.

Each stage reads what the one before kept and writes it as Parquet under the
cluster's shared folder. All but the last return the columns of the documents.

Null texts count as empty; documents with null or repeated identifiers are told apart
by their text as well. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.config import run_dir
from tickforge.llm.dedup import drop_copies
from tickforge.llm.mixing import in_mixed_order, mix_sources
from tickforge.llm.near import drop_near_duplicates
from tickforge.llm.pieces import encode_pieces
from tickforge.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labels of the documents given."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    columns = [docs[c].alias(f"_{i}") for i, c in enumerate(docs.columns)]
    scored = score_toxicity(docs.select(*columns), model, text=f"_{docs.columns.index('text')}")
    return scored.where("predicted = 0").select(*(scored[f"_{i}"].alias(c) for i, c in enumerate(docs.columns)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, stored in an order that keeps sources at their target share throughout."""
    return in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their text as sampled pieces, and their ``turn`` and ``place`` in the mix.

    Files keep no order between them. The mix follows from the documents alone, so it is found again here.
    """
    return encode_pieces(mix_sources(docs)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the last one's result."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
