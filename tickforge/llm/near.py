"""Near duplicates: documents that share most of their five-word sequences.

Two documents link when the Jaccard similarity of their shingle sets is 0.8 or
more. Sets are ordered rare shingles first, the same way everywhere. A set
whose leading fifth occurs nowhere else can have no partner, which settles most
documents at once. For the rest, sets that share a leading shingle are compared
through a prefix tree: sets with a common beginning share its overlap count,
and a branch is left as soon as what remains of it can't reach the needed overlap.

Links only matter between groups that are still apart. Each round compares the
sets around a shingle with one of them, which joins a large group of near copies by as
many comparisons as it has members. What is left apart is compared in full.

Two bounds spare most comparisons of sets that merely share a common passage, and
never a link. What follows a set's leading shingle limits how large a partner
may be. A parity sketch of each set shows how many shingles two sets differ in at least.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.config import run_dir, settings, shared_dir
from tickforge.llm import counts
from tickforge.llm import text as texts

WORDS = 5
_SHARE = (80, 100)
_ROUNDS = 3
_CHUNK = 400
# Tables of groups are kept in parts of about so many sets, and in a few at least. Each part costs a task and files in every later step.
_PART_SETS, _PARTS = 10_000, 16
_BLOCK_BYTES = 3 << 20
# Groups are joined by many small joins. The driver holds whatever they broadcast, so only very small tables are.
_SMALL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "1m", "spark.sql.adaptive.autoBroadcastJoinThreshold": "1m"}
_SKETCH = [f"sketch{i}" for i in range(4)]


def shingles(batch: pa.RecordBatch, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after another, and their number for each.

    Letters A-Z count as lower case. A text with fewer words is one shingle, one without words has none.
    """
    data, offsets = texts.utf8(batch.column("text"))
    data = texts.LOWER[data]
    starts, ends, owner = texts.words(data, offsets)
    hashes = texts.span_hashes(data, starts, ends)
    n = np.bincount(owner, minlength=batch.num_rows)
    long = np.maximum(n - words + 1, np.minimum(n, 1))
    first = np.repeat(np.cumsum(n) - n - np.cumsum(long) + long, long) + np.arange(int(long.sum()))
    room = np.repeat(np.minimum(n, words), long)
    out = room.astype(np.uint64)
    for k in range(words):
        more = hashes[np.minimum(first + k, len(hashes) - 1)] if len(hashes) else hashes
        out = np.where(room > k, texts.mix(out * np.uint64(0x9E3779B97F4A7C15) + more), out)
    end = np.cumsum(long)
    for a, b in zip(end - long, end):
        out[a:b].sort()
    of = np.repeat(np.arange(batch.num_rows), long)
    new = np.r_[True, (out[1:] != out[:-1]) | (of[1:] != of[:-1])][: len(out)]
    return out[new], np.bincount(of[new], minlength=batch.num_rows)


def parity_sketch(keys: np.ndarray) -> np.ndarray:
    """Four 64-bit words: for each of 256 classes of shingles, whether the set holds an odd number.

    Where the sketches of two sets differ, one of the sets has a shingle that the other lacks.
    """
    odd = np.bincount((keys & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shared_sets(docs: pa.Table, answers: pa.Table, shards: int) -> pa.Table:
    """Each document's set size and, if it can have a partner, its shared shingles, rare ones first.

    Totals are of narrowed shingles. One that falls together with another only looks less rare, everywhere alike.
    """
    kinds = {"doc_id": pa.int64(), "n": pa.int64(), "cls": pa.int64(), "lead": pa.int32(), "tokens": pa.list_(pa.int64())}
    kinds |= {name: pa.int64() for name in _SKETCH}
    rows = [pa.schema(kinds.items()).empty_table()]
    batches = docs.select(["doc_id", "text"]).combine_chunks().to_batches()
    for batch in texts.slices(iter(batches)):
        keys, n = shingles(batch)
        totals = counts.lookup(answers, counts.narrowed(keys, shards))  # 0: only here
        end = np.cumsum(n)
        cls, lead, tokens, sketches = [], [], [], []
        for a, b in zip(end - n, end):
            size = b - a
            prefix = size - (4 * size + 4) // 5 + 1
            often = totals[a:b]
            alone = int((often == 0).sum())
            if size == 0 or alone >= prefix:
                cls.append(None), lead.append(None), tokens.append(None), sketches.append([None] * len(_SKETCH))
                continue
            own = keys[a:b]
            order = np.lexsort((own, often))[alone:]
            cls.append(int(texts.mix(texts.mix(own).sum(keepdims=True) + np.uint64(size)).view(np.int64)[0]))
            lead.append(prefix - alone)
            tokens.append(own[order].view(np.int64))
            sketches.append(parity_sketch(own).tolist())
        columns = [batch.column("doc_id").cast(pa.int64()), n, cls, lead, tokens, *zip(*sketches)]
        rows.append(pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), columns)}))
    return pa.concat_tables(rows)


def tree_overlaps(probe: np.ndarray, size: int, sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Which sets reach similarity 0.8 with the probe, by one walk down their prefix tree.

    The tree is a sorted list: sets with a common beginning stand together, and a
    range of the list is a subtree.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
    probe = np.sort(probe)
    similar = np.zeros(len(sets), bool)
    need = -(-_SHARE[0] * (size + sizes) // sum(_SHARE))
    lengths = np.array([len(s) for s in sets], np.int64)
    stack = [(0, len(order), 0, 0)]
    while stack:
        low, high, depth, overlap = stack.pop()
        here = np.array(order[low:high])
        if not len(here) or (overlap + np.minimum(lengths[here] - depth, len(probe) - overlap) < need[here]).all():
            continue
        a, b = sets[order[low]], sets[order[high - 1]]
        short = min(len(a), len(b))
        apart = np.flatnonzero(a[depth:short] != b[depth:short])
        shared = depth + int(apart[0]) if len(apart) else short
        segment = a[depth:shared]
        if len(segment) and len(probe):
            overlap += int((probe[np.minimum(np.searchsorted(probe, segment), len(probe) - 1)] == segment).sum())
        while low < high and lengths[order[low]] == shared:
            similar[order[low]] = overlap >= need[order[low]]
            low += 1
        # A subtree for each next shingle.
        while low < high:
            token, end = sets[order[low]][shared], low + 1
            while end < high and sets[order[end]][shared] == token:
                end += 1
            stack.append((low, end, shared, overlap))
            low = end
    return similar


def _compare(probes: pa.Table, members: pa.Table) -> pa.Table:
    found = np.zeros(0, np.int64)
    if probes.num_rows and members.num_rows:
        sets = [np.asarray(s.values) for s in members["tokens"].combine_chunks()]
        probe = np.asarray(probes["probe_tokens"].combine_chunks()[0].values)
        found = members["b"].to_numpy()[tree_overlaps(probe, probes["probe_n"][0].as_py(), sets, members["n"].to_numpy())]
    a = probes["probe_a"][0].as_py() if probes.num_rows else 0
    return pa.table({"a": pa.array(np.full(len(found), a, np.int64)), "b": pa.array(found)})


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the candidate pairs ``a, b`` whose sets are similar.

    A set with many candidates is compared in several chunks, each a group of its own.
    """
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / _CHUNK).alias("chunks"))
    pairs = pairs.join(many, "a").withColumn("chunk", F.pmod(F.xxhash64("b"), F.col("chunks"))).drop("chunks")
    probes = pairs.select("a", "chunk").distinct().join(sets.withColumnRenamed("cls", "a"), "a").select("a", "chunk", "n", "tokens")
    members = pairs.join(sets.withColumnRenamed("cls", "b"), "b").select("a", "chunk", "b", "n", "tokens")
    probes = probes.select(*(F.col(c).alias(f"probe_{c}") for c in probes.columns))
    return probes.groupBy("probe_a", "probe_chunk").cogroup(members.groupBy("a", "chunk")).applyInArrow(_compare, "a long, b long")


def _kept(table: DataFrame, parts: int) -> DataFrame:
    """The table at a checkpoint, in ``parts`` parts at most."""
    return table.coalesce(parts).checkpoint()


def join_groups(labels: DataFrame, links: DataFrame, between: DataFrame | None = None, fully: bool = True, parts: int = _PARTS) -> tuple[DataFrame, DataFrame]:
    """Labels ``cls, comp`` after joining the groups of linked sets, and the pairs ``x, y`` of labels that still have links between them.

    ``links`` has pairs ``a, b`` of sets, ``between`` what an earlier call left open. Joined fully, there are none of these, and a group has its smallest label. Otherwise each group only
    joins its smallest neighbour, which is most of the work where many sets were compared with one. What is kept on the way has ``parts`` parts at most.
    """
    a, b = (labels.select(F.col("cls").alias(c), F.col("comp").alias(f"c{c}")) for c in "ab")
    edges = links.join(a, "a").join(b, "b").where("ca != cb").select(F.col("ca").alias("x"), F.col("cb").alias("y"))
    edges = _kept((edges if between is None else edges.unionByName(between)).distinct(), parts)
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        to = _kept(both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("to")), parts)
        labels = _kept(labels.join(to, labels["comp"] == to["x"], "left").select("cls", F.coalesce("to", "comp").alias("comp")), parts)
        edges = (
            edges.join(to, "x").select("y", F.col("to").alias("nx"))
            .join(to.withColumnRenamed("x", "y").withColumnRenamed("to", "ny"), "y")
            .where("nx != ny").select(F.col("nx").alias("x"), F.col("ny").alias("y")).distinct()
        )
        edges = _kept(edges, parts)
        if not fully:
            break
    return labels, edges


def _may_link() -> Column:
    """Whether a head and another one ``f...`` around the same shingle can belong to similar sets.

    Tested at the first shingle that two sets share, this holds for every similar pair.
    """
    apart = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"f{c}"))) for c in _SKETCH), F.lit(0))
    return (F.col("n") <= F.col("froom")) & (F.col("fn") <= F.col("room")) & (apart * 9 <= F.col("n") + F.col("fn"))


def _groups(sets: DataFrame) -> DataFrame:
    """``cls, comp`` for all distinct sets (``cls, n, lead, tokens`` and sketches)."""
    parts = max(_PARTS, sets.count() // _PART_SETS)
    labels = _kept(sets.select("cls", F.col("cls").alias("comp")), parts)
    heads = sets.select("cls", "n", *_SKETCH, F.size("tokens").alias("shared"), F.posexplode(F.slice("tokens", F.lit(1), F.col("lead"))).alias("at", "token"))
    # The largest set that can be similar if this is the first shingle in common. Of two
    # similar sets, the smaller one has room for its own size.
    head = ["cls", "n", "room", *_SKETCH]
    heads = heads.withColumn("room", F.floor((F.col("shared") - F.col("at")) * 9 / 4) - F.col("n")).select(*head, "token")
    roomy = F.col("room") >= F.col("n")
    other = [F.col(f"f.{c}").alias(f"f{c}") for c in head]
    # First, one comparison for each set, with the smallest that shares a leading shingle.
    firsts = heads.groupBy("token").agg(F.min(F.when(roomy, F.struct(*head))).alias("f"), F.count("*").alias("sets")).where("sets > 1 AND f IS NOT NULL")
    pairs = heads.join(firsts.select("token", *other), "token").where((F.col("cls") != F.col("fcls")) & _may_link()).groupBy(F.col("cls").alias("b")).agg(F.min("fcls").alias("a"))
    labels, between = join_groups(labels, similar_pairs(_kept(pairs.select("a", "b"), parts), sets), fully=False, parts=parts)
    none = pairs.select("a", "b").limit(0)
    turn, complete = 0, False
    while not complete:
        complete = turn == _ROUNDS
        placed = heads.join(labels, "cls")
        around = placed.groupBy("token").agg(F.min(F.when(roomy, F.struct("comp", *head))).alias("f"), F.min("comp").alias("low"), F.max("comp").alias("high"))
        around = around.where("low != high AND f IS NOT NULL").select("token", F.col("f.comp").alias("fcomp"), *other)
        rows = placed.join(around, "token")
        if not complete:
            pairs = rows.where((F.col("comp") != F.col("fcomp")) & _may_link()).select(F.col("fcls").alias("a"), F.col("cls").alias("b"))
            heads = _kept(rows.where("cls != fcls").select(*head, "token"), parts)
        else:
            rows = rows.select("token", "comp", *head)
            smaller = rows.where(roomy).select("token", *(F.col(c).alias(f"f{c}") for c in ("comp", *head)))
            pairs = rows.join(smaller, "token").where((F.col("comp") != F.col("fcomp")) & (F.struct("fn", "fcls") < F.struct("n", "cls")) & _may_link())
            pairs = pairs.select(F.col("fcls").alias("a"), F.col("cls").alias("b"))
        pairs = _kept(pairs.distinct(), parts)
        if not pairs.isEmpty():
            turn += 1
            # All links so far must count before what is left apart is compared in full.
            labels, between = join_groups(labels, similar_pairs(pairs, sets), between, fully=turn >= _ROUNDS, parts=parts)
        elif heads.isEmpty():
            break
        else:
            turn = _ROUNDS
            labels, between = join_groups(labels, none, between, parts=parts)
    return join_groups(labels, none, between, parts=parts)[0]


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    The component is the smallest identifier that links reach, the row's own included. Texts
    without words, null ones too, link with nothing. Identifiers are whole numbers; rows that repeat one are each
    returned, and a row with a null identifier has a null component unless it has partners.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    folder = run_dir(spark, "near-duplicates")
    blocks, n = counts.in_blocks(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")), block_bytes=_BLOCK_BYTES)

    def keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found, _ = shingles(batch)
        return counts.narrowed(found, n), np.ones(len(found), np.int64)

    answers = counts.total_counts(blocks, keys, n, least=2, narrow=True).where("block >= 0").select("block", "keys", "totals")
    sets = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda docs, found: _shared_sets(docs, found, n), "doc_id long, n long, cls long, lead int, tokens array<long>, " + ", ".join(f"{c} long" for c in _SKETCH))
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.schema(sets.schema).parquet(f"{folder}/sets")
    distinct = sets.where("cls IS NOT NULL").select("cls", "n", "lead", "tokens", *_SKETCH).dropDuplicates(["cls"])
    distinct.write.parquet(f"{folder}/distinct")
    with settings(spark, _SMALL_BROADCASTS):
        labels = _groups(spark.read.schema(distinct.schema).parquet(f"{folder}/distinct"))
    members = sets.select("doc_id", "cls").where("cls IS NOT NULL").join(labels, "cls")
    least = members.groupBy("comp").agg(F.min("doc_id").alias("component_id"))
    found = labels.join(least, "comp").select("cls", "component_id")
    return sets.select("doc_id", "n", "cls").join(found, "cls", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group, with all its columns: that of the smallest identifier (nulls last; ties: any one).

    Rows are told apart by identifier and text together. Rows equal in both are one row here, and stay or go together.
    """
    rows = texts.numbered(docs)
    key, text = (f"c{docs.columns.index(name)}" for name in (key, text))
    row = F.xxhash64(key, text)
    groups = near_duplicates(rows.select(row.alias("row"), text), "row", text).select(F.col("doc_id").alias("row"), "component_id").distinct()
    members = rows.select(row.alias("row"), F.col(key).alias("id")).distinct().join(groups, "row")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"), F.count("*").alias("n"))
    extra = members.join(first.where("n > 1"), "component_id").where("row != first.row").select("row", "id")
    kept = rows.join(extra.hint("shuffle_hash"), (row == F.col("row")) & F.col(key).eqNullSafe(F.col("id")), "left_anti")
    return kept.select(*texts.named(kept, docs.columns))


def document_groups(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
