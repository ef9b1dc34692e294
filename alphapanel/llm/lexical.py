"""Ranked lexical search: the best documents for each of a set of queries, exactly.

A document is a sparse vector of term impacts, a query one of term weights, and a
score their inner product in whole numbers. One scan of the corpus counts what the
queries' terms need; the counts, far smaller than the texts, are then searched.
Each task builds ball trees over blocks of documents. A ball bounds what any of
its documents can score, from its centroid, its radius and its reach along each
term. Queries open the most promising ball first and stop once no closed one can
beat their worst kept document.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alphapanel.llm.runtime import checkpointed, read_table, text_slices

KEPT = 20
QUERY_BYTES = 32_000_000  # text of the queries that one scan of the corpus answers
BLOCK_DOCS = 4096
BLOCK_TERMS = 4096
LEAF_DOCS = 32

# Terms are runs of ASCII letters and digits and of anything beyond ASCII; A to Z count as lower case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, repeats included; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Impact of terms that occur ``counts`` times in documents of ``lengths`` terms, out of ``total`` in the corpus."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * (75 + 25 * lengths.astype(np.int64) * documents // total))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, found, counts): every document's length and how often it has each vocabulary term."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = known.value
        for batch in text_slices(batches):
            lengths, found, counts = [], [], []
            for text in batch.column(1).to_pylist():
                words = terms(text)
                held = Counter(filter(numbers.__contains__, words))
                lengths.append(len(words))
                found.append([numbers[word] for word in held])
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_terms", "found", "counts"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_terms long, found array<int>, counts array<bigint>")


@dataclass
class Balls:
    """Ball tree over the rows of a matrix. Ball i holds rows order[start:stop] and has halves 2i + 1 and 2i + 2."""

    order: np.ndarray
    ranges: dict[int, tuple[int, int]]
    places: dict[int, int]
    centroids: np.ndarray
    radii: np.ndarray
    reach: np.ndarray

    @classmethod
    def over(cls, vectors: np.ndarray, leaf_rows: int = LEAF_DOCS) -> Balls:
        order, ranges, described = np.arange(len(vectors)), {0: (0, len(vectors))}, {}
        waiting = [0]
        while waiting:
            ball = waiting.pop()
            start, stop = ranges[ball]
            held = vectors[order[start:stop]]
            centre = held.mean(axis=0, dtype=np.float64).astype(np.float32)
            apart = held - centre
            distance = np.einsum("ij,ij->i", apart, apart, dtype=np.float64)
            described[ball] = centre, math.sqrt(distance.max()), apart.max(axis=0)
            if stop - start <= leaf_rows or not distance.any():
                continue
            # Split at the middle of the line between two documents far from each other.
            one = held[distance.argmax()]
            other = held[np.einsum("ij,ij->i", held - one, held - one).argmax()]
            along = np.argsort(held @ (other - one), kind="stable")
            order[start:stop] = order[start:stop][along]
            middle = (start + stop) // 2
            ranges[2 * ball + 1], ranges[2 * ball + 2] = (start, middle), (middle, stop)
            waiting += [2 * ball + 1, 2 * ball + 2]
        places = {ball: place for place, ball in enumerate(described)}
        return cls(order, ranges, places, *[np.array(x) for x in zip(*described.values())])

    def bounds(self, columns: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """At least the highest score of any row in each ball, in the order of ``places``.

        Single precision holds centroids and reach to 2^-24 of their size; the
        result is raised by far more than all rounding can take away.
        """
        middle = self.centroids[:, columns] @ weights
        spread = np.minimum(self.reach[:, columns] @ weights, self.radii * math.sqrt(weights @ weights))
        return middle + spread + 1e-5 * (middle + np.abs(spread)) + 1


def search_block(ids: np.ndarray, matrix: np.ndarray, queries: list[tuple[int, np.ndarray, np.ndarray]],
                 best: dict[int, list[tuple[int, int]]], kept: int = KEPT) -> None:
    """Put the documents of one block that are among the best so far into ``best``.

    ``matrix`` has a row of impacts per document. A query is its number, the
    matrix columns of its terms and their whole-number weights. ``best`` holds a heap of (score, -id) per query.
    """
    balls = Balls.over(matrix.astype(np.float32))
    for query, columns, weights in queries:
        heap = best.setdefault(query, [])
        bounds = balls.bounds(columns, weights.astype(np.float64))
        nearest = [(-bounds[0], 0)]
        while nearest:
            bound, ball = heapq.heappop(nearest)
            if -bound < (heap[0][0] if len(heap) == kept else 1):
                break
            if 2 * ball + 1 in balls.places:
                for half in (2 * ball + 1, 2 * ball + 2):
                    heapq.heappush(nearest, (-bounds[balls.places[half]], half))
                continue
            start, stop = balls.ranges[ball]
            rows = balls.order[start:stop]
            scores = matrix[np.ix_(rows, columns)].astype(np.int64) @ weights
            least = heap[0][0] if len(heap) == kept else 1
            for row in np.flatnonzero(scores >= least).tolist():
                entry = (int(scores[row]), -int(ids[rows[row]]))
                if len(heap) < kept:
                    heapq.heappush(heap, entry)
                elif entry > heap[0]:
                    heapq.heapreplace(heap, entry)


def _query_blocks(queries: list[tuple[int, np.ndarray, np.ndarray]], most_terms: int) -> list[tuple[np.ndarray, list]]:
    """Queries in groups that together have up to ``most_terms`` terms (or one longer query), with those terms."""
    groups: list[tuple[set, list]] = []
    for query in queries:
        own = set(query[1].tolist())
        if not groups or len(groups[-1][0] | own) > most_terms:
            groups.append((set(), []))
        groups[-1][0].update(own)
        groups[-1][1].append(query)
    out = []
    for held, members in groups:
        columns = np.array(sorted(held))
        out.append((columns, [(number, np.searchsorted(columns, found), weights) for number, found, weights in members]))
    return out


def _search(counted: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], documents: int, total: int,
            kept: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each query among those that a task has read."""
    asked = counted.sparkSession.sparkContext.broadcast(_query_blocks(queries, BLOCK_TERMS))

    def search_rows(held: list[pa.RecordBatch], best: dict) -> None:
        table = pa.Table.from_batches(held).combine_chunks()
        ids, lengths = table.column(0).to_numpy(), table.column(1).to_numpy()
        sizes = np.diff(table.column(2).chunk(0).offsets.to_numpy())
        found, counts = (table.column(i).chunk(0).flatten().to_numpy() for i in (2, 3))
        rows = np.repeat(np.arange(len(ids)), sizes)
        values = impacts(counts, lengths[rows], documents, total)
        for columns, members in asked.value:
            at = np.minimum(np.searchsorted(columns, found), len(columns) - 1)
            own = columns[at] == found
            present = np.unique(rows[own])
            if len(present):
                matrix = np.zeros((len(present), len(columns)), np.int32)
                matrix[np.searchsorted(present, rows[own]), at[own]] = values[own]
                search_block(ids[present], matrix, members, best, kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {}
        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                if size + part.num_rows > BLOCK_DOCS:
                    search_rows(held, best)
                    held, size = [], 0
                held.append(part)
                size += part.num_rows
        if held:
            search_rows(held, best)
        rows = [(query, -negated, score) for query, heap in best.items() for score, negated in heap]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                         ["query", "doc_id", "score"])

    return counted.where("size(found) > 0 and doc_id is not null").mapInArrow(run, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, kept: int = KEPT, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``kept`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Only scores above 0 count; equal ones go by ascending doc_id. Items without a
    known term and null texts give no row. An item delivered twice is searched
    once; different texts that share an item_id are searched apart, each with its
    own ranks. Documents without an id are counted but never returned, and one
    delivered twice ranks twice. The queries are broadcast, ``query_bytes`` of
    text at a time, and each such part takes one scan of ``docs``.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / query_bytes))
    ranked = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        texts = [Counter(terms(row["text"])) for row in rows]
        vocabulary = {term: number for number, term in enumerate(sorted(set().union(*texts)))}
        counted = checkpointed(count_terms(docs, vocabulary))
        documents, total = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holding = dict(counted.select(F.explode("found").alias("term")).groupBy("term").count().collect())
        queries = []
        for number, held in enumerate(texts):
            own = [vocabulary[t] for t in held]
            weights = [term_weight(documents, holding.get(t, 0)) * n for t, n in zip(own, held.values())]
            if own:
                queries.append((number, np.array(own), np.array(weights, np.int64)))
        if not queries:
            found = counted.limit(0).select(F.lit(0).cast("long").alias("query"), "doc_id", F.col("n_terms").alias("score"))
        else:
            found = _search(counted, queries, documents, max(total, 1), kept)
        names = counted.sparkSession.createDataFrame(
            [(number, row["item_id"]) for number, row in enumerate(rows)],
            items.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= kept)
        best = best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        ranked = best if ranked is None else ranked.unionByName(best)
    return ranked


def rank_benchmark_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return rank_documents(read_table(spark, input_dir, "documents", "doc_id", "text"),
                          read_table(spark, input_dir, "benchmark", "item_id", "text"))
