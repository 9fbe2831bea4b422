"""Document fingerprints from prefix polynomial hashes.

The prefix array of a text holds the hash of each of its beginnings, modulo
a prime. The hash of any span follows from two entries, so spans of any length
compare in constant time, and a binary search finds how far two texts agree.
A fingerprint keeps the smallest span hash of each of 64 classes; texts that
share spans share slots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickforge.llm import text as texts

SPAN = 12
SLOTS = 64
_EMPTY = np.uint64((1 << 64) - 1)


class Prefixes:
    """Prefix hashes of many strings, by code point."""

    def __init__(self, strings: list[str]):
        codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        self.offsets = np.zeros(len(strings) + 1, np.int64)
        np.cumsum([len(s) for s in strings], out=self.offsets[1:])
        self.sums = texts.prefix_hashes(codes)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of spans, equal for equal spans wherever they stand."""
        return texts.between(self.sums, starts, ends)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of strings a[i] and b[i]."""
        at, to = self.offsets[a], self.offsets[b]
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self.offsets[a + 1] - at, self.offsets[b + 1] - to)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.spans(at, at + middle) == self.spans(to, to + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def slots(self) -> np.ndarray:
        """64 slots of 16 bits for each string; a slot without a span is 0.

        A string shorter than a span counts as one span, an empty one as none.
        """
        sizes = np.diff(self.offsets)
        n = np.where(sizes >= SPAN, sizes - SPAN + 1, np.minimum(sizes, 1))
        owner = np.repeat(np.arange(len(n)), n)
        starts = np.arange(int(n.sum())) + np.repeat(self.offsets[:-1] - np.cumsum(n) + n, n)
        hashes = texts.mix(self.spans(starts, np.minimum(starts + SPAN, self.offsets[owner + 1])))
        least = np.full(len(n) * SLOTS, _EMPTY)
        np.minimum.at(least, owner * SLOTS + (hashes & np.uint64(SLOTS - 1)).astype(np.int64), hashes)
        kept = (texts.mix(least) % np.uint64(65535)).astype(np.uint16) + np.uint16(1)
        return np.where(least == _EMPTY, np.uint16(0), kept).reshape(-1, SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of spans that two texts have in common, estimated from their slots; 1 for two empty texts."""
    used = ((a > 0) | (b > 0)).sum(1)
    same = ((a == b) & (a > 0)).sum(1)
    return np.where(used > 0, 2 * same / np.maximum(used + same, 1), 1.0)


def _hex(slots: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in slots]


def fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` to every row; null counts as an empty text.

    Equal texts have equal fingerprints. An existing column of that name is replaced.
    """
    rows = docs.drop("fingerprint")
    names = rows.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, text):
            slots = Prefixes([t or "" for t in batch.column(text).to_pylist()]).slots()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_hex(slots), pa.string())], [*names, "fingerprint"])

    return rows.mapInArrow(add, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", fingerprint string")


def with_next(docs: DataFrame, key: str = "doc_id", block_rows: int = 2_000) -> DataFrame:
    """Rows in blocks by descending key, each block followed by a copy of the next block's first row.

    The last block is followed by the very first row. Adds ``_block`` and
    ``_copy``; rows with a null key come last, and rows with equal keys are ordered by
    text. Blocks are equal ranges of the key, so a task can stream one in
    order without any other task.
    """
    bounds = docs.agg(F.min(key), F.max(key), F.count("*")).first()
    low, high, n = bounds[0] or 0, bounds[1] or 0, bounds[2]
    count = min(max(1, n // block_rows), 10_000)
    width = max(1, -(-(high - low + 1) // count))
    block = F.coalesce(F.floor((F.lit(high) - F.col(key)) / width), F.lit(count)).cast("int")
    rows = docs.withColumn("_block", block).withColumn("_copy", F.lit(False))
    # At most 10,001 blocks, so their first keys fit everywhere.
    heads = rows.groupBy("_block").agg(F.max(key).alias("_head"))
    ring = Window.partitionBy(F.lit(0)).orderBy("_block")
    last = heads.agg(F.max("_block")).first()[0]
    heads = heads.withColumn("_before", F.coalesce(F.lag("_block").over(ring), F.lit(last).cast("int")))
    copies = (
        rows.join(F.broadcast(heads.withColumnRenamed("_block", "_own")), F.col(key).eqNullSafe(F.col("_head")) & (F.col("_block") == F.col("_own")))
        .withColumn("_block", F.col("_before")).withColumn("_copy", F.lit(True)).select(*rows.columns)
    )
    return rows.unionByName(copies).repartition(count, "_block").sortWithinPartitions("_block", "_copy", F.col(key).desc_nulls_last(), "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike they are.

    In the edited form, the beginning of the next document (by descending
    ``doc_id``) stands in for the second half of the text.
    ``kept_chars`` is how far the text and its edited form agree from the start.
    """
    rows = with_next(docs.select("doc_id", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in texts.slices(batches):
            table = pa.Table.from_batches([batch])
            if carried is not None:
                table = pa.concat_tables([carried, table])
            carried = table.slice(table.num_rows - 1)
            block, copy = table["_block"].to_numpy(), table["_copy"].to_pylist()
            at = np.array([i for i in range(table.num_rows - 1) if not copy[i] and block[i] == block[i + 1]], np.int64)
            if not len(at):
                continue
            strings = [t or "" for t in table["text"].to_pylist()]
            edited = [strings[i][: len(strings[i]) - len(strings[i]) // 2] + strings[i + 1][: len(strings[i]) // 2] for i in at]
            both = Prefixes(strings + edited)
            slots = both.slots()
            new = np.arange(len(at)) + len(strings)
            yield pa.RecordBatch.from_arrays(
                [
                    table["doc_id"].combine_chunks().take(pa.array(at)),
                    pa.array([len(strings[i]) for i in at], pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array(_hex(slots[at])),
                    pa.array(_hex(slots[new])),
                    pa.array(likeness(slots[at], slots[new])),
                    pa.array(likeness(slots[at], slots[at + 1])),
                    pa.array(both.common(at, new)),
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "kept_chars"],
            )

    return rows.mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, kept_chars long",
    )


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edit and with its neighbour."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
