"""Near-duplicate detection with 64-bit SimHash fingerprints and bit-sliced comparison.

Fingerprints within ``radius`` bits of each other are linked, exactly: the 64
bits are cut into ``radius + 2`` blocks, so two linked fingerprints agree on at
least two blocks and meet in the bucket of that pair of blocks. Within a bucket
the fingerprints are stored as 64 bit planes. One XOR of a plane with itself,
shifted by k places, compares every fingerprint with the k-th after it, and
carry-save counters add up the differing bits of 64 pairs per machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alphapanel.llm.components import connected_components
from alphapanel.llm.runtime import checkpointed, deal_buckets, read_table, text_slices, whole_groups

SHINGLE_WORDS = 4
HASH_SEED = 42
RADIUS = 4
PLANES_PER_STEP = 8
BUCKET_ROWS = 2048


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingle hashes set it."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = max(1, len(words) - words_per_shingle + 1)
    stops = (ends[min(len(words), words_per_shingle) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], HASH_SEED) for s, e in zip(starts[:last], stops)), np.uint64, last)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(last, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > last
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of each text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            bits = np.array([fingerprint(t, words_per_shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def _shifted(plane: np.ndarray, at: np.ndarray, offset: int) -> np.ndarray:
    """The words ``at`` of a packed bit plane that is moved ``offset`` places towards its start."""
    words, rest = divmod(offset, 64)
    low = plane[at + words] >> np.uint64(rest)
    return low | plane[at + words + 1] << np.uint64(64 - rest) if rest else low


def _pairs_at(planes: np.ndarray, wanted: np.ndarray, offset: int, radius: int) -> np.ndarray:
    """Rows i, among the bits set in ``wanted``, whose distance to row i + offset is at most ``radius``."""
    size = radius.bit_length()
    at = np.flatnonzero(wanted)
    live = wanted[at]
    # The counters start so that they run over at radius + 1.
    first = (1 << size) - 1 - radius
    counters = [np.full(len(at), ~np.uint64(0) if first >> k & 1 else np.uint64(0)) for k in range(size)]
    for start in range(0, 64, PLANES_PER_STEP):
        for plane in planes[start:start + PLANES_PER_STEP]:
            carry = plane[at] ^ _shifted(plane, at, offset)
            for k in range(size):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            live &= ~carry
        keep = live != 0
        if not keep.all():
            at, live, counters = at[keep], live[keep], [c[keep] for c in counters]
        if not len(at):
            return np.empty(0, np.int64)
    lanes = np.unpackbits(live.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, lane = np.nonzero(lanes)
    return at[word] * 64 + lane


def _union(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of a[i] and b[i]; every row keeps pointing at the least row of its set."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(ra, rb)[apart], np.minimum(ra, rb)[apart])
        while True:
            further = roots[roots]
            if np.array_equal(further, roots):
                break
            roots = further


def link_buckets(buckets: np.ndarray, bits: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all fingerprints linked within each bucket, at most one per row.

    ``buckets`` must be sorted. Chains of links inside a bucket come out as a
    star, so the number of edges never exceeds the number of rows.
    """
    _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    order = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[order], starts[order]
    first = np.cumsum(sizes) - sizes
    rows = np.repeat(starts - first, sizes) + np.arange(len(buckets))
    bits = bits[rows]
    group_end = np.repeat(first + sizes, sizes)  # larger buckets come first
    padded = np.zeros(-(-len(bits) // 64) * 64 + 64, np.uint64)
    padded[:len(bits)] = bits
    table = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(table.T), axis=1, bitorder="little").view(np.uint64)
    del table
    roots = np.arange(len(bits))
    for offset in range(1, int(sizes[0]) if len(sizes) else 0):
        used = int(sizes[sizes > offset].sum())
        inside = np.arange(used) + offset < group_end[:used]
        wanted = np.packbits(np.pad(inside, (0, -used % 64)), bitorder="little").view(np.uint64)
        extended = planes if planes.shape[1] > len(wanted) + offset // 64 + 1 else np.pad(
            planes, ((0, 0), (0, len(wanted) + offset // 64 + 2 - planes.shape[1])))
        near = _pairs_at(extended, wanted, offset, radius)
        if len(near):
            roots = _union(roots, near, near + offset)
    linked = np.flatnonzero(roots != np.arange(len(bits)))
    return bits[linked], bits[roots[linked]]


def _bucket_keys(bits: Column, radius: int) -> Column:
    """One key per pair of bit blocks: the pair's number above the bits of both blocks."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    part = lambda i: F.shiftrightunsigned(bits, edges[i]).bitwiseAND((1 << edges[i + 1] - edges[i]) - 1)
    keys = []
    for number, (i, j) in enumerate(combinations(range(blocks), 2)):
        width = edges[j + 1] - edges[j]
        keys.append(F.shiftleft(F.shiftleft(F.lit(number).cast("long"), edges[i + 1] - edges[i]).bitwiseOR(part(i)), width)
                    .bitwiseOR(part(j)))
    return F.array(*keys)


def near_fingerprints(distinct: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(a, b): edges that connect all distinct fingerprints within ``radius`` bits, directly or in steps.

    Buckets over ``bucket_rows`` are spread over many tasks without losing a pair.
    """
    keyed = distinct.select("bits", F.explode(_bucket_keys(F.col("bits"), radius)).alias("key"))
    buckets = deal_buckets(keyed, "key", "bits", bucket_rows).select("bits", "bucket")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            a, b = link_buckets(table.column("bucket").to_numpy(),
                                table.column("bits").to_numpy().astype(np.int64).view(np.uint64), radius)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Texts without a word, null ones included, have fingerprint zero and are
    linked like any other. component_id is the smallest doc_id reachable over
    links of at most ``radius`` differing bits; it is null only if no row of the
    component has a doc_id. Repeated rows come out as often as they came in.
    """
    marked = checkpointed(fingerprints(docs, words_per_shingle))
    distinct = checkpointed(marked.groupBy("bits").agg(F.min("doc_id").alias("least_id")))
    components = connected_components(near_fingerprints(distinct.select("bits"), radius))
    rooted = distinct.join(components, distinct["bits"] == components["node"], "left").select(
        "bits", "least_id", F.coalesce("component", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Near-duplicate component of every document by SimHash."""
    return group_near_duplicates(read_table(spark, input_dir, "documents", "doc_id", "text"))
