"""Removal of passages and near-duplicate paragraphs that repeat across documents.

Two kinds of units are compared. Paragraphs (lines of five words or more) go
through MinHash bands tuned for high recall; paragraphs that meet in a band are
linked if the exact Jaccard similarity of their 5-word shingles is 0.8 or more,
and linked paragraphs form a cluster by connected components. Passages inside
longer text are found by 30-word windows that start at content-chosen words, so
that a shared passage yields equal windows wherever it stands; each is widened
as far as the words around it agree with those around its first occurrence. The first
occurrence in each cluster stays, by document id and then place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphapanel.llm.components import connected_components
from alphapanel.llm.runtime import checkpointed, deal_buckets, discard, least_places, read_table, text_slices, whole_groups
from alphapanel.llm.substrings import bit_map, marked

SHINGLE_WORDS = 5
SIMILARITY = 0.8
WINDOW_SHINGLES = 6  # shingles end to end: 30 words
ANCHOR_SPAN = 16  # any 16 words in a row hold the start of a window
MIN_WORDS = SHINGLE_WORDS * WINDOW_SHINGLES
SIDE_WORDS = ANCHOR_SPAN - 1  # a shared passage goes on for at most so many words beyond its outer windows
TOO_FAR = 255  # bytes that a word adds to a passage, from which widening stops there
RECALL = 0.99
BAND_ROWS = 2
BUCKET_ROWS = 1024

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def bands_for(similarity: float, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """Bands needed so that a pair of this similarity meets in one of them with at least ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity ** rows)))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _ODD
    return values ^ values >> np.uint64(29)


def _combine(values: np.ndarray, count: int, step: int) -> np.ndarray:
    """Hash of ``count`` values that lie ``step`` apart, for every start."""
    size = max(0, len(values) - (count - 1) * step)
    out = np.zeros(size, np.uint64)
    for k in range(count):
        out = out * _ODD + values[k * step:k * step + size]
    return _mix(out)


def anchors(values: np.ndarray, span: int = ANCHOR_SPAN) -> np.ndarray:
    """Places that hold the smallest value of some ``span`` neighbours: equal runs give equal anchors."""
    if len(values) < span:
        return np.array([values.argmin()]) if len(values) else np.empty(0, np.int64)
    places = least_places(values, span)  # ascending
    return places[np.append(True, places[1:] != places[:-1])]


def split_words(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and lower-case hash of every word; places are in bytes."""
    import xxhash

    space = np.concatenate([[True], _SPACE[np.frombuffer(raw, np.uint8)], [True]])
    turns = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = turns[::2], turns[1::2]
    return starts, ends, np.fromiter(map(xxhash.xxh64_intdigest, raw.lower().split()), np.uint64, len(starts))


def find_windows(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window."""
    blocks = _combine(shingles, WINDOW_SHINGLES, SHINGLE_WORDS)
    chosen = anchors(shingles)
    chosen = chosen[chosen < len(blocks)]
    return chosen, blocks[chosen]


def find_units(text: str, bands: int) -> tuple[list[tuple], np.ndarray]:
    """Paragraphs (start, end, set hash, band keys, shingles) and the hashes of all windows; places are in bytes."""
    raw = text.encode("utf-8", "surrogatepass")
    starts, ends, words = split_words(raw)
    if len(starts) < SHINGLE_WORDS:
        return [], np.empty(0, np.uint64)
    shingles = _combine(words, SHINGLE_WORDS, 1)
    windows = find_windows(shingles)[1]
    lines = np.concatenate([[0], np.flatnonzero(np.frombuffer(raw, np.uint8) == 10), [len(raw)]])
    edges = np.searchsorted(starts, lines)
    long = np.flatnonzero(np.diff(edges) >= SHINGLE_WORDS)
    if not len(long):
        return [], windows
    firsts, lasts = edges[long], edges[long + 1] - SHINGLE_WORDS + 1
    ranges = np.stack([firsts, lasts], axis=1).ravel()
    # Shingle hashes are mixed already, so a product with an odd number puts them in a new order.
    orders = _mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.append(shingles, np.uint64(0))
    least = np.array([np.minimum.reduceat(padded * order, ranges)[::2] for order in orders])
    keys = (_mix(least[::2] * _ODD + least[1::2]) + np.arange(bands, dtype=np.uint64)[:, None]).T
    # Each paragraph's distinct shingles in ascending order, one paragraph after the other.
    sizes = lasts - firsts
    owners = np.repeat(np.arange(len(long)), sizes)
    begins = np.cumsum(sizes) - sizes
    values = shingles[np.arange(len(owners)) + np.repeat(firsts - begins, sizes)]
    values = values[np.lexsort((values, owners))]
    fresh = np.append(True, (values[1:] != values[:-1]) | (owners[1:] != owners[:-1]))
    found, counts = values[fresh], np.add.reduceat(fresh, begins, dtype=np.int64)
    stops = np.cumsum(counts)
    sets = _mix(np.bitwise_xor.reduceat(_mix(found), stops - counts) + counts.astype(np.uint64)).view(np.int64)
    content = (found >> np.uint64(32)).astype("<u4").tobytes()
    paragraphs = [(start, end, unit, bands_of, content[4 * (stop - count):4 * stop]) for start, end, unit, bands_of, count, stop in zip(
        starts[firsts].tolist(), ends[lasts + SHINGLE_WORDS - 2].tolist(), sets.tolist(), keys.view(np.int64).tolist(),
        counts.tolist(), stops.tolist())]
    return paragraphs, windows


def units(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, text_hash, start, end, unit, bands, shingles); windows have only their hash, as ``unit``."""
    bands = bands_for(similarity)
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                        ("unit", pa.int64()), ("bands", pa.list_(pa.int64())), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=2_000_000):
            rows: list[tuple] = []
            for doc_id, mark, text in zip(*(c.to_pylist() for c in batch.columns)):
                paragraphs, windows = find_units(text, bands)
                rows += [(doc_id, mark, *p) for p in paragraphs]
                rows += [(None, None, None, None, w, None, None) for w in windows.view(np.int64).tolist()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, "doc_id long, text_hash long, start int, end int, unit long, bands array<long>, shingles binary")


def link_similar(buckets: np.ndarray, names: np.ndarray, shingles: list[bytes], similarity: float) -> list[tuple[int, int]]:
    """Links of at least ``similarity`` that connect what is connected within each bucket.

    A member is compared with a cluster until one link is found; members of a
    cluster that it does not resemble are all compared.
    """
    links = []
    edges = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1)).tolist() + [len(buckets)]
    for first, last in zip(edges[:-1], edges[1:]):
        clusters: list[list[tuple[int, frozenset]]] = []
        for i in range(first, last):
            own = frozenset(np.frombuffer(shingles[i], "<u4").tolist())
            joined, others = [(int(names[i]), own)], []
            for cluster in clusters:
                for name, other in cluster:
                    shared = len(own & other)
                    if shared >= similarity * (len(own) + len(other) - shared):
                        if name != joined[0][0]:
                            links.append((int(names[i]), name))
                        joined += cluster
                        break
                else:
                    others.append(cluster)
            clusters = [*others, joined]
    return links


def shared_bits(hashes: DataFrame) -> Broadcast:
    """Bit map, of fixed size, of the one column of ``hashes`` for every task."""
    return hashes.sparkSession.sparkContext.broadcast(bit_map(hashes.toDF("hash")).tobytes())


def only_marked(rows: DataFrame, flags: Broadcast) -> DataFrame:
    """The rows whose last column is in the bit map, and a few others; nothing is shuffled."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(flags.value, np.uint8)
        for batch in batches:
            seen = marked(bits, batch.column(batch.num_columns - 1).to_numpy().view(np.uint64))
            if len(seen):
                yield batch.take(pa.array(seen))

    return rows.mapInArrow(keep, rows.schema)


def similar_paragraphs(paragraphs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(node, component) over the set hashes of all paragraphs that resemble another, different one."""
    keyed = paragraphs.select("unit", F.explode("bands").alias("key")).distinct()
    shared = keyed.groupBy("key").count().where("count > 1").select("key")
    buckets = checkpointed(deal_buckets(keyed.join(shared, "key"), "key", "unit", BUCKET_ROWS).select("unit", "bucket"))
    # Most paragraphs meet no other, so their shingles are left out before the shuffle.
    contents = only_marked(paragraphs.select("shingles", "unit"), shared_bits(buckets.select("unit"))).groupBy("unit").agg(
        F.min("shingles").alias("shingles"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", 20_000):
            links = link_similar(table.column("bucket").to_numpy(), table.column("unit").to_numpy(),
                                 table.column("shingles").to_pylist(), similarity)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    links = buckets.join(contents, "unit").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        run, "a long, b long")
    return connected_components(links)


def likely_repeated(paragraphs: DataFrame, windows: DataFrame, docs: DataFrame) -> DataFrame:
    """The paragraphs and windows whose ``cluster`` comes twice or more, and a few others.

    Only counts are shuffled; a bit map of fixed size then lets each task leave
    out most of its unique rows. Windows are read from the texts again, so that
    only repeated ones carry ``around``, short hashes of the words on either side
    from the nearest outwards, and ``steps``, how many bytes each of them would add.
    """
    repeated = paragraphs.select("cluster").unionByName(windows).groupBy("cluster").count().where("count > 1").select("cluster")
    flags = shared_bits(repeated)
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                        ("cluster", pa.int64()), ("around", pa.binary()), ("steps", pa.binary())])
    columns = "doc_id long, text_hash long, start int, end int, cluster long, around binary, steps binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(flags.value, np.uint8)
        near = np.arange(SIDE_WORDS + 1)
        for batch in text_slices(batches, max_bytes=2_000_000):
            rows: list[tuple] = []
            for doc_id, mark, text in zip(*(c.to_pylist() for c in batch.columns)):
                starts, ends, words = split_words(text.encode("utf-8", "surrogatepass"))
                chosen, hashes = find_windows(_combine(words, SHINGLE_WORDS, 1))
                seen = marked(bits, hashes) if len(hashes) else []
                if not len(seen):
                    continue
                first, hashes = chosen[seen][:, None], hashes[seen].view(np.int64)
                last = first + MIN_WORDS - 1
                # Beyond the text, words count as 0 and add nothing.
                padded = np.pad((words >> np.uint64(48)).astype("<u2"), SIDE_WORDS)
                around = padded[np.hstack([first - near[1:], last + near[1:]]) + SIDE_WORDS]
                steps = np.hstack([-np.diff(starts[np.maximum(first - near, 0)], axis=1),
                                   np.diff(ends[np.minimum(last + near, len(ends) - 1)], axis=1)])
                steps = np.minimum(steps, TOO_FAR).astype(np.uint8)
                rows += [(doc_id, mark, start, end, h, a.tobytes(), s.tobytes()) for start, end, h, a, s in zip(
                    starts[first[:, 0]].tolist(), ends[last[:, 0]].tolist(), hashes.tolist(), around, steps)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return checkpointed(only_marked(paragraphs, flags).withColumns(
        {"around": F.lit(None).cast("binary"), "steps": F.lit(None).cast("binary")}).unionByName(texts.mapInArrow(read, columns)))


def widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move start and end of windows outwards while ``around`` agrees with ``first_around``."""
    for batch in batches:
        start, end = (batch.column(k).to_numpy().copy() for k in (2, 3))
        rows = np.flatnonzero(batch.column(5).is_valid().to_numpy(zero_copy_only=False) &
                              batch.column(6).is_valid().to_numpy(zero_copy_only=False))
        if len(rows):
            own, first, steps = (np.frombuffer(b"".join(batch.column(k).take(pa.array(rows)).to_pylist()), kind).reshape(
                len(rows), 2, -1) for k, kind in ((5, "<u2"), (6, "<u2"), (7, np.uint8)))
            agreed = np.logical_and.accumulate((own == first) & (steps < TOO_FAR), axis=2)
            added = np.where(agreed, steps, 0).sum(axis=2, dtype=np.int32)
            start[rows] -= added[:, 0]
            end[rows] += added[:, 1]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(start), pa.array(end), batch.column(4)], batch.schema.names[:5])


def repeated_spans(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document with repeats: the byte spans to remove and the documents that keep the same passages.

    Columns: doc_id, text_hash, spans (sorted, merged, start and end), kept_in.
    Rows equal in doc_id and text count as one document. A null doc_id sorts
    first, so its document keeps what others lose. Null and short texts have no
    spans.
    """
    found = checkpointed(units(docs, similarity))
    groups = similar_paragraphs(found.where("bands is not null").select("unit", "bands", "shingles"), similarity)
    place = F.struct("doc_id", "text_hash", "start")
    named = likely_repeated(
        found.where("bands is not null").join(groups, F.col("unit") == F.col("node"), "left").select(
            "doc_id", "text_hash", "start", "end", F.coalesce("component", "unit").alias("cluster")),
        found.where("bands is null").select(F.col("unit").alias("cluster")), docs)
    discard(found)
    first = named.groupBy("cluster").agg(
        F.min(F.struct(place.alias("place"), "around")).alias("first"), F.max(place).alias("last")).where(
        "first.place <> last").select("cluster", "first")
    removed = named.join(first, "cluster").where(place != F.col("first.place")).select(
        "doc_id", "text_hash", "start", "end", F.col("first.place.doc_id").alias("kept"), "around",
        F.col("first.around").alias("first_around"), "steps").mapInArrow(
        widen, "doc_id long, text_hash long, start int, end int, kept long")
    # Spans in order; one that starts within or next to the last merged span widens it.
    merged = F.aggregate(
        F.array_sort("spans"), F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)["end"] + 1 >= s["start"]), F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))))).otherwise(
            F.concat(done, F.array(s))))
    return removed.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("kept").alias("kept_in")).select(
        "doc_id", "text_hash", merged.alias("spans"), F.array_sort("kept_in").alias("kept_in"))


def remove_repeats(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The same rows and columns, with repeated passages cut out of ``text``."""
    spans = repeated_spans(docs, similarity).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans"))
    marked = docs.join(spans, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, cuts in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                if cuts:
                    raw, kept, last = text.encode("utf-8", "surrogatepass"), [], 0
                    for span in cuts:
                        kept.append(raw[last:span["start"]])
                        last = span["end"]
                    text = b"".join([*kept, raw[last:]]).decode("utf-8", "surrogatepass")
                texts.append(text)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    return marked.select(*[docs[c] for c in docs.columns], "_spans").mapInArrow(run, docs.schema)


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document that repeats passages of earlier ones, with the spans and where they stay."""
    spans = repeated_spans(read_table(spark, input_dir, "documents", "doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return spans.select("doc_id", "kept_in", "spans", removed.alias("removed_bytes"))
