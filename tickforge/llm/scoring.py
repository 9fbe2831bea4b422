"""Log probability of texts under a byte model that weighs contexts of every length.

Each byte is eight binary decisions. For each decision and each context (the
bytes before, from none to six), the counts give a Krichevsky-Trofimov estimate.
Context-tree weighting mixes the estimates of all lengths: a longer context
counts as much as it has described the training text better than the shorter.

Every context of the training text counts, however rare. The tree of contexts is
never in one place: contexts that end in the same three bytes are weighed together
in one task, and only the few shorter ones above them are sent to all tasks. Each
block of texts then gets the probabilities of the bytes and contexts it holds.

A plain word model, in which each word stands alone, gives a base to compare with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.config import run_dir, settings
from tickforge.llm import counts
from tickforge.llm import text as texts

DEPTH = 6
# Contexts of this length and more are weighed apart from the shorter ones.
_SPLIT = 3
# A key for the end of a text; its bytes hold spaces, so no word has it.
_END = texts.mix(np.array([0x656E64], np.uint64))
_HELD = 2_000_000
_SLICE_BYTES = 1 << 20
# Blocks are scored in this many turns, so that only a share of the texts and answers is on disk at once.
_TURNS = 3
# What only led to a stored table need not stay on disk until the session ends.
_FREED = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes with DEPTH zeros before each text and a zero that ends it, and where texts begin."""
    n = np.diff(offsets)
    begin = offsets[:-1] + DEPTH * (np.arange(len(n)) + 1)
    out = np.zeros(len(data) + DEPTH * (len(n) + 1), np.uint8)
    out[np.arange(len(data)) + np.repeat(begin - offsets[:-1], n)] = texts.LOWER[data]
    return out, begin


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the DEPTH bytes before it, ends included, and how many each text has."""
    data, offsets = texts.utf8(column)
    symbols, begin = _symbols(data, offsets)
    gram = np.zeros(len(symbols) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        gram = gram << 8 | symbols[k : len(symbols) - DEPTH + k]
    real = np.zeros(len(gram) + 1, np.int8)
    np.add.at(real, begin - DEPTH, 1)
    np.add.at(real, begin - DEPTH + np.diff(offsets) + 1, -1)
    return gram[np.cumsum(real[:-1]) > 0], np.diff(offsets) + 1


def _runs(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of the sorted grams once, with the sum of its counts."""
    first = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    return grams[first], np.add.reduceat(n, first, dtype=np.int32)


def _distinct(grams: np.ndarray) -> np.ndarray:
    """Each gram once. Sorting takes a fraction of the time of a hash table here."""
    grams = np.sort(grams)
    return grams[np.r_[True, grams[1:] != grams[:-1]]]


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often these texts have each gram, added up as far as fits in memory."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def total() -> tuple[np.ndarray, np.ndarray]:
        grams, n = (np.concatenate(x) for x in zip(*held))
        held.clear()
        order = np.argsort(grams)
        return _runs(grams[order], n[order])

    # Sorting small slices takes less memory than a hash table over large ones.
    for batch in texts.slices(batches, limit=_SLICE_BYTES):
        found, sizes = _grams(batch.column("text"))
        learned = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), sizes)
        found = np.sort(found << 1 | learned)
        held.append(_runs(found >> 1, found & 1))
        if sum(len(k) for k, _ in held) > _HELD:
            held.append(total())
            if len(held[0][0]) > _HELD * 3 // 4:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], names=["gram", "n"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in total()], names=["gram", "n"])


def byte_contexts(docs: DataFrame) -> DataFrame:
    """``gram, n``: how often each byte follows each DEPTH bytes; the gram's last byte is the one that follows.

    Those that only texts with ``held_out`` have are there with a count of 0.
    """
    return docs.mapInArrow(_gram_counts, "gram long, n int").groupBy("gram").agg(F.sum("n").alias("n"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function by Stirling's series, for x of 0.5 or more."""
    z = x + 8
    series = (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    product = np.ones_like(x)
    for k in range(8):
        product *= x + k
    return series - np.log(product)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)


class _Level:
    """All decisions after contexts of one length: keys of context and leading bits, counts, and summed weights of longer contexts."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.keys, self.zeros, self.ones = keys, zeros, ones
        self.own = _estimate(zeros, ones)
        self.weighted = self.own if below is None else np.logaddexp(self.own, below) - math.log(2)

    def shorter(self, depth: int) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """For contexts of ``depth`` bytes, one less than here: which each belongs to, and keys, counts and weights there."""
        parent, keys = pd.factorize(self.keys & ((1 << 8 * (depth + 1)) - 1))
        return parent, (keys, *(np.bincount(parent, x, len(keys)) for x in (self.zeros, self.ones, self.weighted)))

    def mixed(self, shorter: np.ndarray, left: np.ndarray, fallback: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the next longer contexts start from: share of the mix so far, weight left, and the probability of a 1 here.

        A context that never met a decision leaves it to the next shorter one.
        """
        total = self.zeros + self.ones
        one = (self.ones + 0.5) / (total + 1)
        stay = np.exp(np.minimum(self.own - math.log(2) - self.weighted, 0))
        return shorter + left * stay * one, left * (1 - stay), np.where(total > 0, shorter + left * one, fallback)


def _climb(level: _Level, depth: int, top: int) -> tuple[list[_Level], list[np.ndarray]]:
    """Levels from ``depth`` up to ``top``, and the way from each to the next."""
    levels, parents = [level], []
    for d in range(depth - 1, top - 1, -1):
        parent, above = levels[-1].shorter(d)
        levels.append(_Level(*above))
        parents.append(parent)
    return levels, parents


def _decisions(gram: np.ndarray, n: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, _Level]:
    """One bit of each gram's last byte, the decision it belongs to, and all these decisions after DEPTH bytes."""
    one = gram >> (7 - bit) & 1
    which, keys = pd.factorize(gram & ~255 | 1 << bit | (gram & 255) >> (8 - bit))
    return one, which, _Level(keys, np.bincount(which, n * (1 - one), len(keys)), np.bincount(which, n * one, len(keys)), None)


def _short_contexts(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Sorted keys of the decisions after _SPLIT - 1 bytes, and what longer contexts start from there."""
    levels, parents = _climb(_Level(*(table[c].to_numpy() for c in ("key", "zeros", "ones", "below"))), _SPLIT - 1, 0)
    n = len(levels[-1].keys)
    state = levels[-1].mixed(np.zeros(n), np.ones(n), np.full(n, 0.5))
    for level, parent in zip(levels[-2::-1], parents[::-1]):
        state = level.mixed(*(x[parent] for x in state))
    order = np.argsort(levels[0].keys)
    return levels[0].keys[order], *(x[order] for x in state)


def byte_scores(grams: DataFrame, shards: int) -> DataFrame:
    """``shard, grams, scores``: log10 probability of each gram's last byte after the bytes before it.

    ``grams`` has ``gram, n``, as ``byte_contexts`` gives them. A gram is in the shard that ``_shard`` names.
    """
    family = F.pmod(F.xxhash64(F.shiftright("gram", 8).bitwiseAND((1 << 8 * _SPLIT) - 1)), F.lit(shards)).cast("int")
    grouped = grams.withColumn("family", family).groupBy("family")

    def weigh(table: pa.Table) -> pa.Table:
        gram, n = table["gram"].to_numpy(), table["n"].to_numpy()
        parts = []
        for bit in range(8):
            levels, _ = _climb(_decisions(gram, n, bit)[2], DEPTH, _SPLIT)
            parts.append(pa.table(dict(zip(("key", "zeros", "ones", "below"), levels[-1].shorter(_SPLIT - 1)[1]))))
        return pa.concat_tables(parts)

    short = grouped.applyInArrow(weigh, "key long, zeros double, ones double, below double").groupBy("key")
    short = short.agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow()
    shared = grams.sparkSession.sparkContext.broadcast(_short_contexts(short))

    def score(table: pa.Table) -> pa.Table:
        gram, n = table["gram"].to_numpy(), table["n"].to_numpy()
        known, *start = shared.value
        scores = np.zeros(len(gram))
        for bit in range(8):
            one, which, longest = _decisions(gram, n, bit)
            levels, parents = _climb(longest, DEPTH, _SPLIT)
            at = np.searchsorted(known, levels[-1].keys & ((1 << 8 * _SPLIT) - 1))
            state = levels[-1].mixed(*(x[at] for x in start))
            for level, parent in zip(levels[-2::-1], parents[::-1]):
                state = level.mixed(*(x[parent] for x in state))
            high = state[2][which]
            scores += np.log10(np.where(one == 1, high, 1 - high))
        shard = _shard(gram, shards)
        order = np.argsort(shard, kind="stable")
        sizes = np.bincount(shard, minlength=shards)
        used = np.flatnonzero(sizes)
        return pa.table({"shard": used.astype(np.int32), "grams": texts.lists(gram[order], sizes[used]), "scores": texts.lists(scores[order].astype(np.float32), sizes[used])})

    return grouped.applyInArrow(score, "shard int, grams array<long>, scores array<float>")


def _shard(gram: np.ndarray, shards: int) -> np.ndarray:
    return (texts.mix(gram.view(np.uint64)) % np.uint64(shards)).astype(np.int64)


def _in_order(gram: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of distinct grams by shard and value, in which a block asks and is answered, and each one's shard."""
    shard = _shard(gram, shards)
    order = np.argsort(gram)
    # Small integers are put in order without comparing them.
    return order[np.argsort(shard[order].astype(np.min_scalar_type(shards)), kind="stable")], shard


def _packed(grams: np.ndarray) -> bytes:
    """Sorted grams as their differences, first bytes first, which compress well."""
    return np.diff(grams, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64))


def _block_scores(blocks: DataFrame, model: DataFrame, shards: int) -> DataFrame:
    """``block, shard, scores``: scores of the distinct grams of each block, in the order of ``_in_order``."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition can hold several blocks; their rows come mixed.
        held: dict[int, list[np.ndarray]] = {}
        for batch in texts.slices(batches):
            block = batch.column("block").to_numpy()
            for b in np.unique(block):
                column = batch.column("text") if (block == b).all() else batch.column("text").filter(pa.array(block == b))
                held.setdefault(int(b), []).append(_distinct(_grams(column)[0]))
        for b in list(held):
            gram = _distinct(np.concatenate(held.pop(b)))
            order, shard = _in_order(gram, shards)
            sizes = np.bincount(shard, minlength=shards)
            used = np.flatnonzero(sizes)
            parts = [_packed(x) for x in np.split(gram[order], np.cumsum(sizes[used])[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), b, np.int32)), pa.array(used.astype(np.int32)), pa.array(parts, pa.binary())], names=["block", "shard", "grams"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        grams = known["grams"].combine_chunks().flatten().to_numpy()
        order = np.argsort(grams)
        grams, scores = grams[order], known["scores"].combine_chunks().flatten().to_numpy()[order]
        found = [scores[np.searchsorted(grams, _unpacked(x.as_py()))] for x in asked["grams"]]
        return pa.table({"block": asked["block"], "shard": asked["shard"], "scores": texts.lists(np.concatenate(found or [scores[:0]]), np.array([len(x) for x in found], np.int64))})

    asked = blocks.mapInArrow(ask, "block int, shard int, grams binary")
    return asked.groupBy("shard").cogroup(model.groupBy("shard")).applyInArrow(answer, "block int, shard int, scores array<float>")


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of all rows of ``doc_id, text, held_out``, learned from those that are not held out.

    Letters A-Z count as lower case and null as an empty text. Returns ``doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.
    Scores are log10 probabilities. Each text ends with a token of its own. Without training
    text, every byte has the same probability.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "scores")
    def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = texts.utf8(batch.column("text"))
        lower = texts.LOWER[data]
        starts, ends, owner = texts.words(lower, offsets)
        n = batch.num_rows
        return np.concatenate([texts.span_hashes(lower, starts, ends), np.repeat(_END, n)]), np.concatenate([owner, np.arange(n)]), n

    def keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found, owner, _ = tokens(batch)
        return found, (~batch.column("held_out").to_numpy(zero_copy_only=False))[owner].astype(np.int64)

    blocks, shards = counts.in_blocks(docs.select("doc_id", "text", "held_out"))
    totals = counts.total_counts(blocks, keys, shards)
    with settings(spark, _FREED):
        totals.write.parquet(f"{folder}/totals")
        byte_contexts(docs.select("text", "held_out")).write.parquet(f"{folder}/grams")
        model = byte_scores(spark.read.schema("gram long, n long").parquet(f"{folder}/grams"), shards)
        model.write.parquet(f"{folder}/model")
    totals, model = (spark.read.schema(x.schema).parquet(f"{folder}/{name}") for x, name in ((totals, "totals"), (model, "model")))
    known = totals.where("block < 0").agg(F.sum("n"), F.sum("distinct")).first()
    n_train, n_distinct = int(known[0] or 0), int(known[1] or 0)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        parts = []
        if table.num_rows:
            gram, sizes = _grams(table["text"].combine_chunks())
            which, gram = pd.factorize(gram)
            by_gram = np.empty(len(gram), np.float32)
            by_gram[_in_order(gram, shards)[0]] = answers.filter(pc.is_valid(answers["shard"])).sort_by("shard")["scores"].combine_chunks().flatten().to_numpy()
            sums = np.append(0, np.cumsum(by_gram[which], dtype=np.float64))
            ends = np.cumsum(sizes)
            totals = sums[ends] - sums[ends - sizes]
        done = 0
        for batch in texts.slices(iter(table.combine_chunks().to_batches())):
            found, owner, n = tokens(batch)
            seen = counts.lookup(answers, found)
            n_tokens = np.bincount(owner, minlength=n)
            # (c + 1) / (N + V + 1) for each token
            base = np.bincount(owner, np.log10(seen + 1.0), n) - n_tokens * math.log10(n_train + n_distinct + 1)
            _, offsets = texts.utf8(batch.column("text"))
            total = totals[done : done + n]
            done += n
            parts.append(pa.table({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "n_tokens": n_tokens, "n_known": np.bincount(owner, seen > 0, n).astype(np.int64), "train_tokens": np.full(n, n_train),
                "base_score": base, "score": total, "bits_per_byte": -total * math.log2(10) / (np.diff(offsets) + 1),
            }))
        return pa.concat_tables(parts) if parts else pa.table({name: pa.array([], kind) for name, kind in _SCORES.items()})

    for turn in range(min(_TURNS, shards)):
        some, asked = (x.where((F.col("block") >= 0) & (F.col("block") % _TURNS == turn)) for x in (blocks, totals))
        answers = asked.select("block", "keys", "totals").unionByName(_block_scores(some, model, shards), allowMissingColumns=True)
        scores = some.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
            score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
        )
        with settings(spark, _FREED):
            scores.write.mode("append").parquet(f"{folder}/scores")
    return spark.read.schema(scores.schema).parquet(f"{folder}/scores")


_SCORES = {
    "doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(),
    "base_score": pa.float64(), "score": pa.float64(), "bits_per_byte": pa.float64(),
}


def document_scores(spark, data_dir: str) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 7 == 2).alias("held_out")))
