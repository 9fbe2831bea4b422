"""Jobs that compare the quotes of all brokers over the whole tick history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.config import prepare_session
from tickforge.operators import brokers
from tickforge.operators.fills import fill_costs
from tickforge.operators.ticks import clean_ticks
from tickforge.plans.candles import tick_history
from tickforge.sources.lake import read_landed, read_raw_ticks, table_path


def _history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Clean ticks, compacted or only landed yet, and the names of the brokers."""
    prepare_session(spark)
    tables = read_raw_ticks(spark, table_path(data_dir, "bronze_ticks")), read_landed(spark, table_path(data_dir, "landed_ticks"))
    names = tables[0].select("broker").union(tables[1].select("broker")).distinct().orderBy("broker").collect()
    bronze, landed = (clean_ticks(t, keep=("broker",)) for t in tables)
    return bronze.unionByName(landed), [row.broker for row in names if row.broker is not None]


def best_quotes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best bid and ask across all brokers at every moment a quote changes, and which broker offers them."""
    return brokers.best_quotes(*_history(spark, data_dir))


def broker_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How wide each broker's spread is per instrument, and how much of the time it offers the best price."""
    return brokers.compare_brokers(*_history(spark, data_dir))


def order_fill_costs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What small and large orders would have cost over the whole tick history."""
    prepare_session(spark)
    return fill_costs(clean_ticks(tick_history(spark, data_dir), keep=("broker", "bids", "asks")))
