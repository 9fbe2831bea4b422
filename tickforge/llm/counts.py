"""Counts of words or word sequences over a whole corpus, sent back to where they are needed.

Texts are dealt into blocks of bounded size. A block sends each distinct key
once, with its count in the block, to the shard that owns the key; shards add
up and answer every block with the totals of its own keys. No count or key is
ever held by one task alone, a frequent key costs one entry per block, and no
vocabulary has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm import text as texts

BLOCK_BYTES = 6 << 20


def in_blocks(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The rows with a ``block`` number, dealt out by block, and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(max(1, -(-size // block_bytes)))
    return docs.withColumn("block", F.pmod(F.xxhash64(F.lit(3), F.col(key)), F.lit(blocks)).cast("int")).repartition(blocks, "block"), blocks


def total_counts(blocks: DataFrame, keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], shards: int, least: int = 1, narrow: bool = False) -> DataFrame:
    """Totals of each block's keys: rows of ``block, keys, totals`` and, with block -1, ``n`` and ``distinct``.

    ``keys`` gives the 64-bit keys of a batch of rows, with repeats, and what each
    counts for. Only totals of ``least`` or more are sent back. With ``narrow``, keys are
    below ``shards`` times 2**32, as ``narrowed`` makes them, and take half the space on the way.
    """
    kind = pa.int32() if narrow else pa.int64()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A partition can hold several blocks; their rows come mixed.
        held: dict[int, list] = {}
        for batch in texts.slices(batches):
            block = batch.column("block").to_numpy()
            for b in np.unique(block):
                found = keys(batch if (block == b).all() else batch.filter(pa.array(block == b)))
                held.setdefault(int(b), []).append(_add_up(*found))
        for b in list(held):
            parts = held.pop(b)
            found, n = _add_up(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            shard = (found % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            sizes = np.bincount(shard, minlength=shards)
            used = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), b, np.int32)), pa.array(used.astype(np.int32)), texts.lists(_sent(found[order], shards, narrow), sizes[used], kind), texts.lists(n[order].astype(np.int32), sizes[used])],
                names=["block", "shard", "keys", "counts"],
            )

    def answer(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        held = table["keys"].combine_chunks()
        sizes = np.diff(held.offsets.to_numpy())
        found = held.flatten().to_numpy()
        if narrow and len(found):
            found = found.view(np.uint32).astype(np.int64) * shards + table["shard"][0].as_py()
        which, distinct = pd.factorize(found)
        totals = np.bincount(which, table["counts"].combine_chunks().flatten().to_numpy(), len(distinct)).astype(np.int64)
        back = totals[which]
        keep = back >= least
        owner = np.repeat(np.arange(len(block)), sizes)[keep]
        kept = np.bincount(owner, minlength=len(block))
        none = [None] * len(block)
        rows = pa.table([table["block"], texts.lists(found[keep], kept), texts.lists(back[keep], kept), pa.array(none, pa.int64()), pa.array(none, pa.int64())], names=_NAMES)
        summary = pa.table([pa.array([-1], pa.int32()), pa.array([None], pa.list_(pa.int64())), pa.array([None], pa.list_(pa.int64())), pa.array([int(totals.sum())]), pa.array([int((totals > 0).sum())])], names=_NAMES)
        return pa.concat_tables([rows, summary])

    sent = blocks.mapInArrow(count, f"block int, shard int, keys array<{'int' if narrow else 'long'}>, counts array<int>")
    return sent.groupBy("shard").applyInArrow(answer, "block int, keys array<long>, totals array<long>, n long, distinct long")


_NAMES = ["block", "keys", "totals", "n", "distinct"]


def narrowed(keys: np.ndarray, shards: int) -> np.ndarray:
    """Keys with only as many bits as ``shards`` shards of 2**32 keys can tell apart.

    Different keys can fall together, the less likely the more shards there are.
    """
    return keys % np.uint64(shards << 32)


def _sent(keys: np.ndarray, shards: int, narrow: bool) -> np.ndarray:
    return (keys // np.uint64(shards)).astype(np.uint32).view(np.int32) if narrow else keys.view(np.int64)


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    which, distinct = pd.factorize(keys)
    return distinct, np.bincount(which, counts, len(distinct)).astype(np.int64)


def lookup(answers: pa.Table, wanted: np.ndarray) -> np.ndarray:
    """Totals of the wanted keys from a block's answers; 0 for keys that were not sent back."""
    keys = answers["keys"].combine_chunks().flatten().to_numpy()
    totals = answers["totals"].combine_chunks().flatten().to_numpy()
    at = pd.Index(keys).get_indexer(wanted.view(np.int64))
    return np.where(at >= 0, totals[at], 0) if len(totals) else np.zeros(len(wanted), np.int64)
