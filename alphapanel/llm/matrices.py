"""Packed token-id matrices for training, written as tables of binary blocks.

Pieces are packed best-fit decreasing; a segment tree over the free capacities
finds the fullest sequence with room in logarithmic time. Each task packs its
own documents in blocks of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from alphapanel.llm import tokens
from alphapanel.llm.runtime import checkpointed, read_table

BLOCK_TOKENS = 4_000_000
MATRIX_ROWS = 128

SEGMENT = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64())])
MATRIX_SCHEMA = (
    "n_rows int, ids binary, position_ids binary, cu_seqlens array<array<int>>, "
    "segments array<array<struct<doc_id: bigint, piece: int, start: bigint>>>")


class CapacityTree:
    """Open sequences by free capacity; every inner node counts the sequences below it."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, free: int, change: int) -> None:
        node = free + self.size
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, free: int, sequence: int) -> None:
        self.open[free].append(sequence)
        self._count(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """(sequence, free) with the least free capacity of at least ``length``, removed; None if none has room."""
        node = length + self.size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        free = node - self.size
        self._count(free, -1)
        return self.open[free].pop(), free


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Item numbers per sequence; longest items first, each into the fullest sequence with room."""
    tree, sequences = CapacityTree(capacity), []
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[item])
        if found is None:
            sequence, free = len(sequences), capacity
            sequences.append([])
        else:
            sequence, free = found
        sequences[sequence].append(item)
        tree.add(free - lengths[item], sequence)
    return sequences


def _matrix(rows: list[list[tuple]], length: int, id_type: str) -> tuple:
    """One output row: ids padded with 0, positions that restart with each segment, and where segments end."""
    ids, positions = np.zeros((len(rows), length), id_type), np.zeros((len(rows), length), "<u2")
    ends, segments = [], []
    for r, row in enumerate(rows):
        at = 0
        ends.append([0])
        for _, _, _, part in row:
            ids[r, at:at + len(part)] = part
            positions[r, at:at + len(part)] = np.arange(len(part))
            at += len(part)
            ends[-1].append(at)
        segments.append([{"doc_id": d, "piece": p, "start": s} for d, p, s, _ in row])
    return len(rows), ids.tobytes(), positions.tobytes(), ends, segments


def pack_matrices(docs: DataFrame, vocabulary: str, length: int = tokens.SEQUENCE_TOKENS,
                  id_type: str = "<u2") -> DataFrame:
    """Pack (doc_id, text) rows into id matrices of ``length`` columns.

    A row holds up to 128 sequences: ``ids`` and ``position_ids`` are row-major
    little-endian matrices, ``cu_seqlens`` has the cumulative segment lengths of
    each sequence and ``segments`` the documents' pieces in the same order. Only
    documents over ``length`` tokens are cut, and no token is lost. A null text
    is one end id; repeated rows are packed as often as they occur. ``id_type``
    must hold the vocabulary's largest id, and ``length`` may be up to 65,535.
    """
    if length > 65_535:
        raise ValueError("position ids are 16 bits wide: length must be at most 65,535")
    ids_type = pa.schema([("n_rows", pa.int32()), ("ids", pa.binary()), ("position_ids", pa.binary()),
                          ("cu_seqlens", pa.list_(pa.list_(pa.int32()))), ("segments", pa.list_(pa.list_(SEGMENT)))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            sequences = best_fit_decreasing([len(p[3]) for p in held], length)
            # Sequences with room left wait for the next block, a tenth of the block at most.
            sequences.sort(key=lambda s: -sum(len(held[i][3]) for i in s))
            ready = len(sequences) if last else max(1, len(sequences) * 9 // 10)
            rows = [[held[i] for i in s] for s in sequences]
            for start in range(0, ready, MATRIX_ROWS):
                values = _matrix(rows[start:min(ready, start + MATRIX_ROWS)], length, id_type)
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, ids_type)], schema=ids_type)
            held[:] = [piece for row in rows[ready:] for piece in row]

        count = 0
        for piece in tokens.pieces(batches, vocabulary, length):
            held.append((*piece[:3], piece[3].astype(id_type)))
            count += len(piece[3])
            if count >= BLOCK_TOKENS:
                yield from flush(False)
                count = sum(len(p[3]) for p in held)
        if held:
            yield from flush(True)

    return docs.select("doc_id", "text").mapInArrow(run, MATRIX_SCHEMA)


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the id matrices of all documents, then list every packed sequence with its documents."""
    docs = read_table(spark, input_dir, "documents", "doc_id", "text")
    written = checkpointed(pack_matrices(docs, tokens.default_ranks()))
    return written.selectExpr("posexplode(arrays_zip(cu_seqlens, segments)) as (row_in_matrix, row)", "ids").selectExpr(
        "row_in_matrix", "transform(row.segments, s -> s.doc_id) as doc_ids", "row.cu_seqlens as cu_seqlens",
        "array_max(row.cu_seqlens) as n_tokens",
        f"crc32(substring(ids, row_in_matrix * {2 * tokens.SEQUENCE_TOKENS} + 1, {2 * tokens.SEQUENCE_TOKENS})) as ids_crc32")
