"""Training conversations from reply trees.

Messages name the message they reply to. Self-joins find every path from a
first message to a last reply; each join doubles the distance covered, so a
conversation of a thousand turns takes ten. Branches are ranked by the mean
score of their messages, and each chosen branch becomes one formatted text.

The template writes a turn as ``<role>text</>`` and a line end. Inside roles and
texts, backslash and angle brackets are written as ``\\b``, ``\\l`` and ``\\g``, so
no text can imitate a mark and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickforge.config import shared_dir

END = "</>\n"
_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for plain, written in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(_ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def reply_chain(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id, turn, role, text``), each a reply to the one before.

    Turns come in order of ``turn``, then role and text; null turns come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select("conv_id", number.alias("message_id"), (number - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Every root-to-leaf path: ``conv, leaf, message_id, above``, one row per message on it.

    ``above`` counts the steps from the leaf. A reply to a message that does not
    exist starts a path of its own. Replies in a circle have no last reply and
    are on no path.
    """
    shared_dir(messages.sparkSession)
    nodes = messages.select("conv", "message_id", "parent_id")
    parents = nodes.select("conv", F.col("message_id").alias("parent_id")).distinct()
    jump = nodes.join(parents, ["conv", "parent_id"]).select("conv", F.col("message_id").alias("at"), F.col("parent_id").alias("to")).distinct().checkpoint()
    replied = jump.select("conv", F.col("to").alias("message_id")).distinct()
    paths = nodes.select("conv", "message_id").distinct().join(replied, ["conv", "message_id"], "left_anti")
    paths = paths.select("conv", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("above"))
    step = 1
    while True:
        further = (
            paths.join(jump.withColumnRenamed("at", "message_id"), ["conv", "message_id"])
            .select("conv", "leaf", F.col("to").alias("message_id"), (F.col("above") + step).alias("above")).checkpoint()
        )
        if further.isEmpty():
            return paths
        paths = paths.unionByName(further)
        ahead = jump.select("conv", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jump = jump.join(ahead, ["conv", "to"]).select("conv", "at", F.col("beyond").alias("to")).checkpoint()
        step *= 2


def format_conversations(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """The best branches of each reply tree, one row per branch.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``. Returns
    ``conv_id, leaf, rank, score, n_turns, formatted, loss_spans``; the spans are the
    parts of ``formatted`` (start from 1, length) that hold texts of the role to
    learn from. Null roles and texts are empty, null scores 0; ties go to the
    smaller leaf. Messages without an id are left out; rows that repeat an id are
    consecutive turns.
    """
    rows = messages.where("message_id IS NOT NULL").withColumn("conv", F.coalesce(F.col("conv_id").cast("string"), F.lit("\0null")))
    paths = reply_paths(rows)
    content = rows.select(
        "conv", "conv_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("body"),
    )
    ranked = (
        paths.join(content.select("conv", "message_id", "score"), ["conv", "message_id"])
        .groupBy("conv", "leaf").agg(F.avg("score").alias("score"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("conv").orderBy(F.desc("score"), "leaf")))
        .where(F.col("rank") <= branches)
    )
    head = F.concat(F.lit("<"), escape(F.col("role")), F.lit(">"))
    chosen = paths.join(ranked, ["conv", "leaf"]).join(content.drop("score"), ["conv", "message_id"]).withColumn("head", head)
    whole = F.length("head") + F.length("body") + len(END)
    order = Window.partitionBy("conv", "leaf").orderBy(F.desc("above"), "role", "body")
    turn = F.struct(
        "place", F.concat("head", "body", F.lit(END)).alias("written"), "learn",
        (F.col("before") + F.length("head") + 1).alias("start"), F.length("body").cast("long").alias("length"),
    )
    return (
        chosen.withColumn("place", F.row_number().over(order))
        .withColumn("before", F.coalesce(F.sum(whole).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("learn", F.col("role") == learn_from)
        .groupBy("conv", "leaf", "rank", "score")
        .agg(F.first("conv_id").alias("conv_id"), F.count("*").alias("n_turns"), F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id", "leaf", "rank", "score", "n_turns",
            F.array_join("turns.written", "").alias("formatted"),
            F.expr("transform(filter(turns, t -> t.learn), t -> struct(t.start AS start, t.length AS length))").alias("loss_spans"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    written = F.filter(F.split(formatted, END), lambda t: t != "")
    return F.transform(
        written,
        lambda t: F.struct(
            unescape(F.substring_index(F.substring(t, 2, 2**31 - 1), ">", 1)).alias("role"),
            unescape(F.substring_index(t, ">", -1)).alias("text"),
        ),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and describe each by what reads back from the result."""
    rows = format_conversations(reply_chain(turns)).withColumn("read", read_turns(F.col("formatted")))
    spoken = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr("formatted", s["start"].cast("int"), s["length"].cast("int")))), "")
    return rows.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "formatted",
    )
