"""Exact removal of long byte strings that already occur earlier in the corpus.

Every 100-byte window is filed under an anchor, its 40-byte gram of least hash,
so equal windows always meet. Anchors seen once cannot repeat; a fixed-size bit
map of the others lets each task leave out the rest of its text. Runs of windows
that are equal as a whole need only their earliest place. Different runs around
one anchor are compared with a suffix array: windows that agree are neighbours
in it, and all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphapanel.llm.runtime import checkpointed, deal_buckets, discard, least_places, read_table, text_slices, whole_groups
from alphapanel.llm.suffixes import suffix_array

WINDOW = 100
GRAM = 40
MAP_BITS = 27
MAP_BUCKET_BITS = 32_768  # bits per row of Spark's bitmap functions
BUCKET_ROWS = 8192
SORT_ROWS = 2000
MATCH_STEP = 5

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept between calls and grown as needed."""
    held = _powers.get(base)
    if held is None or len(held) < size:
        factors = np.full(max(size, 1 << 16) * 2, base, np.uint64)
        factors[0] = 1
        held = _powers[base] = np.multiply.accumulate(factors)
    return held[:size]


class WindowRuns:
    """Runs of windows with the same anchor in one text: parallel arrays, one entry per run.

    anchor: hash of the gram; content: hash of all bytes of the run and the gram's
    place in it; ahead: bytes before the gram; start and stop: the run's bytes.
    """

    def __init__(self, raw: bytes):
        count = max(0, len(raw) - WINDOW + 1)
        if not count:
            self.anchor = self.content = np.empty(0, np.uint64)
            self.start = self.stop = self.ahead = np.empty(0, np.int64)
            return
        values = _BYTES[np.frombuffer(raw, np.uint8)] * _power_table(_BASE, len(raw))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        unshift = _power_table(_INVERSE, len(raw))
        grams = _mix((sums[GRAM:] - sums[:-GRAM]) * unshift[:len(raw) - GRAM + 1])
        chosen = least_places(grams, WINDOW - GRAM + 1)
        self.start = np.flatnonzero(np.diff(chosen, prepend=-1))
        self.stop = np.append(self.start[1:], count) - 1 + WINDOW
        self.ahead = chosen[self.start] - self.start
        self.anchor = grams[chosen[self.start]]
        whole = (sums[self.stop] - sums[self.start]) * unshift[self.start]
        self.content = _mix(whole + self.anchor + _mix((self.ahead << 20 | self.stop - self.start).astype(np.uint64)))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(29)


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes, WindowRuns]]:
    for batch in text_slices(batches):
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            raw = (text or "").encode("utf-8", "surrogatepass")
            yield doc_id, raw, WindowRuns(raw)


def bit_map(hashes: DataFrame) -> np.ndarray:
    """One bit per value of the column ``hash``, modulo the map's size: 16 MB at most, whatever the number of rows."""
    place = F.col("hash").bitwiseAND((1 << MAP_BITS) - 1) + 1
    rows = checkpointed(hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    out = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    width = MAP_BUCKET_BITS // 8
    for row in rows.toLocalIterator():
        out[(row.bucket - 1) * width:row.bucket * width] = np.frombuffer(row.bits, np.uint8)
    discard(rows)
    return out


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes whose bit is set."""
    at = (hashes & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
    return np.flatnonzero(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1)


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """Column ``hash``: anchors that occur twice or more, counted per task before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(np.minimum(counts, 2))], ["hash", "n"])

        for _, _, runs in _runs_of(batches):
            held.append(runs.anchor)
            size += len(runs.anchor)
            if size > 500_000:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return docs.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash")


def candidate_runs(docs: DataFrame) -> DataFrame:
    """(hash, content, doc_id, start, stop): window runs whose anchor may repeat."""
    flags = docs.sparkSession.sparkContext.broadcast(bit_map(repeated_anchors(docs)).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(flags.value, np.uint8)
        for doc_id, _, runs in _runs_of(batches):
            seen = marked(bits, runs.anchor)
            if len(seen):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.anchor[seen].view(np.int64)), pa.array(runs.content[seen].view(np.int64)),
                     pa.array([doc_id] * len(seen), pa.int64()), pa.array(runs.start[seen]), pa.array(runs.stop[seen])],
                    ["hash", "content", "doc_id", "start", "stop"])

    return docs.mapInArrow(run, "hash long, content long, doc_id long, start long, stop long")


def run_bytes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (bucket, hash, content, doc_id, start) with the bytes around each run's anchor, from the texts.

    Only runs that a bit map of the wanted ones lets through are shuffled.
    """
    mark = F.col("content").bitwiseXOR(F.shiftleft("doc_id", 20)).bitwiseXOR(F.col("start"))
    flags = docs.sparkSession.sparkContext.broadcast(bit_map(wanted.select(mark.alias("hash"))).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(flags.value, np.uint8)
        for doc_id, raw, runs in _runs_of(batches):
            if doc_id is None:
                continue
            own = np.uint64((doc_id << 20) & (1 << 64) - 1) ^ runs.start.astype(np.uint64)
            seen = marked(bits, runs.content ^ own)
            if len(seen):
                places = list(zip(runs.start[seen].tolist(), runs.ahead[seen].tolist(), runs.stop[seen].tolist()))
                around = [raw[a:a + k] + raw[a + k + GRAM:z] for a, k, z in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.content[seen].view(np.int64)), pa.array([doc_id] * len(seen), pa.int64()),
                     pa.array([p[0] for p in places]), pa.array([p[1] for p in places]), pa.array(around, pa.binary())],
                    ["content", "doc_id", "start", "ahead", "around"])

    found = docs.mapInArrow(run, "content long, doc_id long, start long, ahead long, around binary")
    return wanted.join(found, ["content", "doc_id", "start"])


def shared_parts(runs: list[tuple[int, int, int, int, bytes]]) -> list[tuple[int, int, int]]:
    """(run number, low, high) of the bytes beside each anchor that may lie in windows of two different runs.

    A window with the same bytes in two runs also has all but ``MATCH_STEP`` of
    them in common from the next lower multiple of that step before the anchor.
    """
    beside = WINDOW - GRAM
    reach = beside - MATCH_STEP
    seen: dict[tuple[int, int, bytes], int] = {}
    least, most = [beside] * len(runs), [-1] * len(runs)
    for k, (anchor, _, _, ahead, sides) in enumerate(runs):
        lowest = max(0, reach - (len(sides) - ahead))
        for before in range(-(-lowest // MATCH_STEP) * MATCH_STEP, min(ahead, reach) + 1, MATCH_STEP):
            first = seen.setdefault((anchor, before, sides[ahead - before:ahead - before + reach]), k)
            if first != k:
                for run in (first, k):
                    least[run] = min(least[run], before)
                    most[run] = max(most[run], before)
    return [(k, max(0, runs[k][3] - high - MATCH_STEP), runs[k][3] + beside - low)
            for k, (low, high) in enumerate(zip(least, most)) if high >= 0]


def later_windows(runs: list[tuple[int, int, int, int, bytes]]) -> list[tuple[int, int, int]]:
    """(doc_id, start, stop) of all bytes in windows that another of the given runs has earlier.

    Each run is (anchor, doc_id, start, bytes before the anchor, bytes beside it).
    """
    runs = list(dict.fromkeys(runs))  # several buckets of an anchor may hold one run
    span = WINDOW - GRAM + 1  # a window is the anchor, as one symbol, and the bytes beside it
    anchors: dict[int, int] = {}
    text: list[int] = []
    held: list[tuple[int, int, int, int]] = []  # first place in the text, number of windows, doc_id and start of the first
    for k, low, high in shared_parts(runs):
        anchor, doc_id, start, before, sides = runs[k]
        held.append((len(text), min(high, len(sides)) - low + 2 - span, doc_id, start + low))
        text += sides[low:before]
        text.append(anchors.setdefault(anchor, 257 + len(anchors)))
        text += sides[before:high]
        text.append(256)
    if not held:
        return []
    place, count, doc_ids, starts = np.array(held, np.int64).T
    count = np.maximum(count, 0)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    places, doc_ids, starts = (np.repeat(v, count) for v in (place, doc_ids, starts))
    places, starts = places + step, starts + step
    # Equal windows are neighbours in the suffix array.
    window_at = np.full(len(text), -1)
    window_at[places] = np.arange(len(places))
    ordered = window_at[suffix_array(text)]
    ordered = ordered[ordered >= 0]
    symbols, same = np.array(text), np.arange(1, len(ordered))
    for k in range(span):
        same = same[symbols[places[ordered[same]] + k] == symbols[places[ordered[same - 1]] + k]]
    opens = np.ones(len(ordered), np.int64)
    opens[same] = 0
    group = np.cumsum(opens)
    doc_ids, starts = doc_ids[ordered], starts[ordered]
    by_age = np.lexsort((starts, doc_ids, group))
    later = by_age[1:][group[by_age[1:]] == group[by_age[:-1]]]
    later = later[np.lexsort((starts[later], doc_ids[later]))]
    doc_ids, starts = doc_ids[later], starts[later]
    apart = np.flatnonzero((np.diff(doc_ids) != 0) | (np.diff(starts) > WINDOW)) + 1
    if not len(later):
        return []
    return list(zip(doc_ids[np.append(0, apart)].tolist(), starts[np.append(0, apart)].tolist(),
                    (starts[np.append(apart - 1, len(later) - 1)] + WINDOW).tolist()))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop), overlaps included: bytes in 100-byte strings that also start earlier."""
    docs = docs.select("doc_id", "text")
    runs = checkpointed(candidate_runs(docs))
    place = F.struct("doc_id", "start")
    # Runs are equal if the 64-bit hashes of their anchor and of all their bytes both agree.
    firsts = runs.groupBy("hash", "content").agg(F.min(place).alias("first"))
    # Equal runs: all but the earliest are covered from end to end.
    copies = runs.join(firsts, ["hash", "content"]).where(
        place != F.col("first")).select("doc_id", "start", "stop")
    # Different runs around the same anchor may still share windows.
    crowds = firsts.groupBy("hash").count().where("count > 1").select("hash")
    wanted = checkpointed(firsts.join(crowds, "hash").select("hash", "content", "first.doc_id", "first.start"))
    compared = run_bytes(docs, deal_buckets(wanted, "hash", "content", BUCKET_ROWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", SORT_ROWS):
            columns = (table.column(c).to_pylist() for c in ("hash", "doc_id", "start", "ahead", "around"))
            spans = later_windows(list(zip(*columns)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([s[k] for s in spans], pa.int64()) for k in range(3)], ["doc_id", "start", "stop"])

    shared = compared.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        run, "doc_id long, start long, stop long")
    return copies.unionByName(shared)


def deduplicate(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) with ``kept`` the remaining bytes of each document.

    A byte goes if a 100-byte string over it also starts earlier: in a document
    of smaller doc_id, or earlier in the same one. Strings are judged on the
    input and never cross documents. Null texts are empty. doc_id must be
    unique and set; rows that share one are cut alike.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    joined = docs.select("doc_id", "text").join(spans, "doc_id", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for doc_id, text, cuts in zip(*(c.to_pylist() for c in batch.columns)):
                raw = (text or "").encode("utf-8", "surrogatepass")
                kept, last, pieces = [], 0, 0
                for start, stop in sorted((c["start"], c["stop"]) for c in cuts or ()):
                    if start > last or not pieces:
                        kept.append(raw[last:start])
                        pieces += 1
                    last = max(last, stop)
                rest = b"".join([*kept, raw[last:]])
                rows.append((doc_id, len(raw), len(raw) - len(rest), pieces, rest))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of every document after removing repeated 100-byte strings."""
    cut = deduplicate(read_table(spark, input_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
