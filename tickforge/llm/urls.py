"""URL filtering by the block lists of the day a page was fetched.

List entries are dated events: a domain joins or leaves a list. Consecutive
events become intervals in which an entry holds, and every capture is judged by
the entries that held when it was fetched, not by today's lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)"


def host_of(url: Column) -> Column:
    """Lower-case host name of a URL, or null if there is none."""
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(".")), F.lit(""))


def listed_intervals(events: DataFrame) -> DataFrame:
    """When each domain was on each list: ``list, domain, since, until`` (null: still on it).

    ``events`` has ``list, domain, listed`` (true: joins, false: leaves) and ``at``. Of events at one
    moment, joining comes last and so wins. Events without a domain, date or direction say nothing.
    """
    timeline = Window.partitionBy("list", "domain").orderBy("at", "listed")
    return (
        events.where("domain IS NOT NULL AND at IS NOT NULL AND listed IS NOT NULL")
        .withColumn("domain", F.lower("domain"))
        .withColumn("until", F.lead("at").over(timeline))
        .where("listed AND (until IS NULL OR until > at)")
        .select("list", "domain", F.col("at").alias("since"), "until")
    )


def judge_captures(captures: DataFrame, events: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``host``, ``lists`` (those that had the host or a parent domain at fetch time) and ``blocked``.

    Every row stays, also repeated ones. A row without a host or fetch time is on no list.
    Existing columns of these names are replaced. The lists are looked up once for each host and
    moment, so a host with a large part of all captures is spread by time.
    """
    rows = captures.drop("host", "lists", "blocked").withColumn("host", host_of(F.col(url)))
    moments = rows.select("host", F.col(fetched_at).alias("_at")).where("host IS NOT NULL AND _at IS NOT NULL").distinct()
    parents = F.expr("transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))")
    held = listed_intervals(events)
    on = (F.col("_domain") == held["domain"]) & (F.col("_at") >= held["since"]) & (held["until"].isNull() | (F.col("_at") < held["until"]))
    found = (
        moments.withColumn("_domain", F.explode(parents)).join(held, on)
        .groupBy("host", "_at").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    )
    return (
        rows.join(found.withColumnRenamed("host", "_host"), (F.col("host") == F.col("_host")) & (F.col(fetched_at) == F.col("_at")), "left")
        .drop("_host", "_at").withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
        .withColumn("blocked", F.size("lists") > 0)
    )
