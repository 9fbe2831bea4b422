"""Sampled segmentation of text into vocabulary pieces, and lossless decoding.

Every way to cut a text into pieces has a probability, the product of its
pieces' probabilities. Forward filtering sums the probability of all ways to
reach each position; backward sampling then draws one way from the end of the
text, with exactly its probability. The draw depends only on the row's key, the
seed and the text, so a rerun or another cluster gives the same pieces.

Pieces are byte strings here: the vocabulary's mark for a space is a space, and
its 256 byte pieces cover whatever no other piece does. The pieces of a text
therefore join to exactly its bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm import text as texts

MODEL_FILE = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
# Sums of probabilities are scaled anew after this many bytes, so that they never get too small.
_SCALED = 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Text that a task works on at a time; its lattice takes a hundred times the space and more.
_SLICE_BYTES = 1 << 20


class Vocabulary:
    """Pieces of a SentencePiece model as a byte trie with a weight for each piece.

    The model ranks its pieces by score and gives no probabilities. The weight
    is 1/(rank + 10), after the usual fall of frequency with rank; byte pieces
    rank last.
    """

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        n = model.get_piece_size()
        self.bytes: list[bytes] = [b""] * n
        weight = np.zeros(n)
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(n):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:-1], 16)
                self.bytes[i], self.byte_ids[value] = bytes([value]), i
                weight[i] = 1 / (2 * n)
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.bytes[i] = model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
                weight[i] = 1 / (10 - model.get_score(i))
        self.weight = weight / weight.sum()
        used = sorted({b for i in range(n) if not model.is_byte(i) for b in self.bytes[i]})
        self.classes = np.full(256, len(used), np.int64)
        self.classes[used] = np.arange(len(used))
        self.width = len(used) + 1
        nodes: dict[tuple[int, int], int] = {}
        ends = {0: -1}
        for i, piece in enumerate(self.bytes):
            if not piece or model.is_byte(i):
                continue
            node = 0
            for b in piece:
                node = nodes.setdefault((node, int(self.classes[b])), len(nodes) + 1)
            ends[node] = i
        self.next = np.zeros((len(nodes) + 1) * self.width, np.int32)
        for (node, c), to in nodes.items():
            self.next[node * self.width + c] = to
        self.piece = np.full(len(nodes) + 1, -1, np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.size = np.array([len(b) for b in self.bytes], np.int64)
        self.longest = int(self.size.max())


def _stretches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where stretches begin: at texts, and at a space or line end after another byte."""
    new = np.zeros(len(data) + 1, bool)
    space = (data == 32) | (data == 10)
    new[1:-1] = space[1:] & ~space[:-1]
    new[offsets] = True
    return np.flatnonzero(new[:-1])


def sample_pieces(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one sampled segmentation of each text, and their number for each text."""
    starts = _stretches(data, offsets)
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
    ends = np.append(starts[1:], len(data))
    # Equal stretches share one lattice; longer ones come first, so those with a
    # byte in a column are a leading part.
    which, distinct = pd.factorize(texts.span_hashes(data, starts, ends))
    first = np.empty(len(distinct), np.int64)
    first[which[::-1]] = np.arange(len(starts))[::-1]
    by_size = np.argsort(starts[first] - ends[first], kind="stable")
    rank = np.empty(len(first), np.int32)
    rank[by_size] = np.arange(len(first), dtype=np.int32)
    which, first = rank[which], first[by_size]
    size = (ends - starts)[first]
    base = np.cumsum(size) - size
    total = int(size.sum())
    chars = data[np.repeat(starts[first] - base, size) + np.arange(total)]
    codes = vocabulary.classes[chars]

    # Forward: positions column by column, following the trie from each. `reach`
    # holds the summed probability of all ways to get to the end of a byte, and
    # `last` and `before` chain the arcs that end there. In long stretches, `scale` is
    # the logarithm of what the sums at a byte were multiplied by.
    reach, last = np.zeros(total), np.full(total, -1, np.int32)
    parts, made = [], 0
    width = vocabulary.width
    shorter = -size
    scale = np.zeros(total) if size[0] > _SCALED else None
    for column in range(int(size[0])):
        at = base[: np.searchsorted(shorter, -column, "left")] + column
        room = size[: len(at)] - column
        flow = reach[at - 1] if column else np.ones(len(at))
        if column >= _SCALED:
            scale[at] = scale[at - 1]
            if column % _SCALED == 0:
                scale[at] -= np.log(flow)
                for step in range(min(vocabulary.longest, int(room[0]))):
                    inside = room > step
                    reach[at[inside] + step] /= flow[inside]
                flow = np.ones(len(at))
        live, node = np.arange(len(at)), np.zeros(len(at), np.int64)
        arcs = [(live, at, vocabulary.byte_ids[chars[at]])]
        for step in range(vocabulary.longest):
            node = vocabulary.next[node * width + codes[at[live] + step]]
            keep = np.flatnonzero(node)
            live, node = live[keep], node[keep]
            found = vocabulary.piece[node]
            hit = np.flatnonzero(found >= 0)
            if len(hit):
                arcs.append((live[hit], at[live[hit]] + step, found[hit]))
            more = np.flatnonzero(room[live] > step + 1)
            live, node = live[more], node[more].astype(np.int64)
            if not len(live):
                break
        for who, to, ids in arcs:
            mass = flow[who] * vocabulary.weight[ids]
            reach[to] += mass
            parts.append((ids, mass, last[to]))
            last[to] = np.arange(made, made + len(to), dtype=np.int32)
            made += len(to)
    arc_id, mass, before = (np.concatenate(x) for x in zip(*parts))
    del parts

    def share(arc: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mass of arcs in the scale of the byte where they end."""
        if scale is None:
            return mass[arc]
        return mass[arc] * np.exp(scale[end] - scale[end - vocabulary.size[arc_id[arc]] + 1])

    # Backward: every stretch of every text draws its own arcs.
    left = base[which]
    place = left + size[which] - 1
    text_of = np.searchsorted(offsets, starts, "right") - 1
    key = texts.mix(seeds[text_of] + (starts - offsets[text_of]).astype(np.uint64) * _STEP)
    live = np.arange(len(starts))
    count = np.zeros(len(starts), np.int64)
    drawn = []
    while len(live):
        key = texts.mix(key + _STEP)
        rest = (key >> np.uint64(11)).astype(np.float64) / (1 << 53) * reach[place]
        arc = last[place]
        rest -= share(arc, place)
        behind = np.flatnonzero((rest > 0) & (before[arc] >= 0))
        while len(behind):
            to = before[arc[behind]]
            arc[behind] = to
            left_over = rest[behind] - share(to, place[behind])
            rest[behind] = left_over
            behind = behind[(left_over > 0) & (before[to] >= 0)]
        ids = arc_id[arc]
        drawn.append((live, ids))
        count[live] += 1
        place = place - vocabulary.size[ids]
        more = np.flatnonzero(place >= left)
        live, place, left, key = live[more], place[more], left[more], key[more]
    end = np.cumsum(count)
    out = np.empty(int(end[-1]), np.int32)
    for step, (who, ids) in enumerate(drawn):
        out[end[who] - 1 - step] = ids
    return out, np.bincount(text_of, count, len(offsets) - 1).astype(np.int64)


_loaded: dict[str, Vocabulary] = {}


def _vocabulary(content: bytes) -> Vocabulary:
    """The vocabulary of a model file's content, built once in a Python worker."""
    import hashlib
    import tempfile

    name = hashlib.sha256(content).hexdigest()
    if name not in _loaded:
        with tempfile.NamedTemporaryFile(suffix=".model") as f:
            f.write(content)
            f.flush()
            _loaded[name] = Vocabulary(f.name)
    return _loaded[name]


def _model(model_path: str | None) -> bytes:
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as f:
        return f.read()


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, text: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows with their pieces in place of ``_seed``, their last column."""
    for batch in texts.slices(batches, text, _SLICE_BYTES):
        data, offsets = texts.utf8(batch.column(text))
        ids, counts = sample_pieces(vocabulary, data, offsets, batch.column("_seed").to_numpy().view(np.uint64))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts.lists(ids, counts)], [*names, "piece_ids"])


def encode_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", model_path: str | None = None, seed: int = 0) -> DataFrame:
    """Add ``piece_ids``, one sampled segmentation of the text of every row.

    Null and empty texts have no pieces. Rows with equal keys and texts get equal
    pieces; a null key is a key of its own. An existing ``piece_ids`` is replaced.
    """
    rows = docs.drop("piece_ids", "_seed").withColumn("_seed", F.xxhash64(F.lit(seed), F.col(key)))
    model = docs.sparkSession.sparkContext.broadcast(_model(model_path))
    names = rows.columns[:-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _encoded(batches, _vocabulary(model.value), text, names)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("piece_ids", "_seed").schema)
    return rows.mapInArrow(encode, f"{kinds}, piece_ids array<int>")


def decode_pieces(rows: DataFrame, pieces: str = "piece_ids", model_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text whose pieces these are; null pieces give null.

    An id outside the vocabulary or null stops the job.
    """
    rows = rows.drop("decoded")
    model = rows.sparkSession.sparkContext.broadcast(_model(model_path))
    names = rows.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _vocabulary(model.value).bytes
        for batch in batches:
            decoded = [None if ids is None else b"".join([table[i] for i in ids]).decode() for ids in batch.column(pieces).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], [*names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{kinds}, decoded string")


def document_pieces(spark, data_dir: str) -> DataFrame:
    """Every document as sampled pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs).select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids")
