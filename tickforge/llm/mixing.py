"""Interleaving of sources by target weight, with a bound on every prefix.

Each source's rows form blocks. A source with n of the L turns in a period owns
the window from floor(k*L/n) to ceil((k+1)*L/n) for its block k: the first is the
block's release time, the second its deadline. Serving the released block with the earliest
deadline at each turn keeps every source within one block of its share at every
moment. Periods repeat until a source runs out; from then on the rest share its
turns. Every row of the input is placed exactly once.

Everything here is DataFrame and SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickforge.llm import text as texts

BLOCK_ROWS = 32
PERIOD_TURNS = 256
_BUCKET_ROWS = 10_000

# The turns of one period in order. `quota` holds each source's turns; the fold
# keeps how many each has had and appends the source that is served at turn t.
_EARLIEST_DEADLINE_FIRST = """
aggregate(
  sequence(0, turns - 1),
  struct(transform(quota, q -> 0) AS had, cast(array() AS array<int>) AS served),
  (s, t) -> transform(
    array(array_min(transform(quota, (q, i) ->
      if(s.had[i] < q AND s.had[i] * turns DIV greatest(q, 1) <= t,
         struct(((s.had[i] + 1) * turns + q - 1) DIV greatest(q, 1) AS deadline, i AS source),
         struct(2147483647L AS deadline, i AS source)))).source),
    pick -> struct(transform(s.had, (h, i) -> if(i = pick, h + 1, h)) AS had, concat(s.served, array(pick)) AS served)
  )[0],
  s -> s.served
)"""


def turn_table(sizes: DataFrame, block_rows: int = BLOCK_ROWS, period: int = PERIOD_TURNS) -> DataFrame:
    """Global turn of each source's blocks, as one row per kind of period, source and block in it.

    ``sizes`` has ``source``, ``rows`` and ``weight`` (null or below 0 counts as 0; every source gets
    one turn in a period at least, so sources of weight 0 come slowly, not
    never). There are at most two kinds of period for each source that runs out.
    """
    share = F.expr("transform(sources, s -> greatest(1, cast(round(s.weight * {} / greatest(total, 1e-300)) AS int)))".format(period))
    return (
        sizes.select(
            F.struct(
                "source",
                F.ceil(F.col("rows") / block_rows).alias("blocks"),
                F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"),
            ).alias("s")
        )
        .agg(F.sort_array(F.collect_list("s")).alias("sources"), F.sum("s.weight").alias("total"))
        .where("size(sources) > 0")
        .withColumn("turns_each", share)
        .withColumn(
            "kinds",
            F.expr(
                "array_sort(array_distinct(concat(array(0L), flatten(transform(sources, (s, i) -> "
                "array(s.blocks DIV turns_each[i], s.blocks DIV turns_each[i] + 1))))))"
            ),
        )
        .select("sources", "turns_each", "kinds", F.posexplode("kinds").alias("kind", "from_period"))
        .withColumn("to_period", F.expr("coalesce(get(kinds, kind + 1), 9223372036854775807L)"))
        .withColumn("quota", F.expr("transform(sources, (s, i) -> cast(greatest(0L, least(turns_each[i], s.blocks - from_period * turns_each[i])) AS int))"))
        .withColumn("turns", F.expr("aggregate(quota, 0, (a, q) -> a + q)"))
        .where("turns > 0")
        .withColumn("before", F.expr("aggregate(transform(sources, (s, i) -> least(s.blocks, from_period * turns_each[i])), 0L, (a, b) -> a + b)"))
        .withColumn("served", F.expr(_EARLIEST_DEADLINE_FIRST))
        .select("sources", "turns_each", "from_period", "to_period", "turns", "before", "quota", F.posexplode("served").alias("turn", "i"))
        .withColumn("nth", F.row_number().over(Window.partitionBy("from_period", "i").orderBy("turn")) - 1)
        .select(
            F.expr("sources[i].source").alias("source"),
            F.expr("turns_each[i]").alias("each"),
            F.expr("quota[i]").alias("quota"),
            "from_period", "to_period", "turns", "before", "nth", "turn",
        )
    )


def mix_sources(
    docs: DataFrame, key: str = "doc_id", source: str = "source",
    weights: dict[str, float] | None = None, block_rows: int = BLOCK_ROWS, period: int = PERIOD_TURNS,
) -> DataFrame:
    """Every row with its ``turn`` (block's place in the mix) and ``place`` in the block.

    Without ``weights``, a source's target is the square root of its row count,
    which lifts small sources; a source that ``weights`` lacks has weight 0. A null source is a source of its own. Within
    a source, rows come in an order drawn from ``key``; repeated and null keys are kept. A period has at least ``period``
    turns, and two for each source. Existing columns ``turn`` and ``place`` are replaced.
    """
    docs = docs.drop("turn", "place")
    rows = texts.numbered(docs)
    key, source = (f"c{docs.columns.index(name)}" for name in (key, source))
    rows = rows.withColumn("_source", F.coalesce(F.col(source).cast("string"), F.lit("\0null")))
    sizes = rows.groupBy(F.col("_source").alias("source")).agg(F.count("*").alias("rows"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.sqrt("rows"))
    else:
        given = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]) if weights else F.create_map().cast("map<string,double>")
        sizes = sizes.withColumn("weight", given[F.col("source")].cast("double"))
    # Sources are few next to rows; their tables have a row for each turn of a few periods, so every task can have them.
    period = max(period, 2 * sizes.count())
    limited = F.broadcast(sizes.select(F.col("source").alias("_source"), F.greatest(F.lit(1), F.ceil(F.col("rows") / _BUCKET_ROWS)).alias("_buckets")))

    # Number each source's rows without bringing a source into one task: count in
    # buckets of bounded size, then add up the buckets before.
    order = F.xxhash64(key)
    rows = rows.join(limited, "_source").withColumn("_bucket", F.pmod(F.xxhash64(F.lit(7), F.col(key)), "_buckets"))
    starts = rows.groupBy("_source", "_bucket").agg(F.count("*").alias("_n"))
    starts = starts.withColumn("_start", F.sum("_n").over(Window.partitionBy("_source").orderBy("_bucket")) - F.col("_n")).drop("_n")
    within = F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy(order, key)) - 1
    rows = rows.withColumn("_within", within).join(starts, ["_source", "_bucket"]).withColumn("_nth", F.col("_start") + F.col("_within"))

    turns = F.broadcast(turn_table(sizes, block_rows, period).withColumnsRenamed({c: f"_{c}" for c in ("each", "quota", "from_period", "to_period", "turns", "before", "turn")}).withColumnsRenamed({"source": "_source", "nth": "_block"}))
    each = F.broadcast(turn_table(sizes, block_rows, period).select(F.col("source").alias("_source"), F.col("each").alias("_e")).distinct())
    block = F.floor(F.col("_nth") / block_rows)
    placed = (
        rows.join(each, "_source")
        .withColumn("_period", F.floor(block / F.col("_e")))
        .withColumn("_block", (block % F.col("_e")).cast("int"))
        .join(turns, ["_source", "_block"])
        .where("_period >= _from_period AND _period < _to_period")
    )
    return placed.select(
        *texts.named(placed, docs.columns),
        F.expr("_before + (_period - _from_period) * _turns + _turn").alias("turn"),
        F.expr(f"cast(_nth % {block_rows} AS int)").alias("place"),
    )


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """All rows, sorted by their place in the mix, with the columns they came with."""
    columns = docs.columns
    mixed = mix_sources(texts.numbered(docs), f"c{columns.index('doc_id')}", f"c{columns.index('source')}")
    return mixed.orderBy("turn", "place").select(*texts.named(mixed, columns))


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """The place of every document when sources are mixed by the square root of their size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs)
