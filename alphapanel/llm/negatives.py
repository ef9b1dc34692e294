"""Hard negatives for contrastive training: rows of another label that score just below an anchor's own kind.

Anchors are clustered by direction. For each cluster, a task sorts its candidates
once by the highest inner product that any member could have with them; that
follows from a candidate's length and its angle to the cluster's centre, less the
widest angle of a member. All members walk this one list together, and each
leaves as soon as the bound of the next candidate shows that nothing further down
can change its result. Positives are searched first; their scores then set the
band in which negatives count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alphapanel.llm.runtime import checkpointed, read_table

ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 10
BAND = (30, 90)  # percent of the positive's score
SCALE = 256
ANCHORS_PER_SCAN = 20_000
CLUSTER_ANCHORS = 64
CLUSTER_PASSES = 6
SLICE_ROWS = 65_536
FIRST_STEP, LAST_STEP = 256, 4096
_NONE = np.iinfo(np.int64).min
_LAST = np.iinfo(np.int64).max


@dataclass
class Cluster:
    """Anchors of similar direction; ``angle`` is the widest between a member and the centre."""

    members: np.ndarray
    centre: np.ndarray
    angle: float


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; a zero row points along the first axis."""
    lengths = np.linalg.norm(vectors, axis=1)
    out = vectors / np.where(lengths > 0, lengths, 1)[:, None]
    out[lengths == 0, :1] = 1
    return out


def cluster_anchors(vectors: np.ndarray, size: int = CLUSTER_ANCHORS, passes: int = CLUSTER_PASSES) -> list[Cluster]:
    """Group anchors by direction in about one cluster per ``size`` of them; large clusters are cut into runs."""
    units = unit_rows(vectors.astype(np.float64))
    centres = units[::size]
    for _ in range(passes):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(units, len(units) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = unit_rows(np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, sums, centres))
    out = []
    for cluster in np.unique(nearest):
        near = np.flatnonzero(nearest == cluster)
        near = near[np.argsort(-(units[near] @ centres[cluster]), kind="stable")]
        for start in range(0, len(near), 4 * size):
            members = near[start:start + 4 * size]
            centre = unit_rows(units[members].sum(axis=0, keepdims=True))[0]
            closest = np.clip((units[members] @ centre).min(), -1, 1)
            out.append(Cluster(members, centre, math.acos(closest)))
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exact within 64 bits."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2.0 ** 53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


class Best:
    """The ``kept`` highest scores of many searches with the ids that have them; ties go to the smaller id."""

    def __init__(self, searches: int, kept: int):
        self.kept = kept
        self.scores = np.full((searches, kept), _NONE)
        self.ids = np.full((searches, kept), _LAST)

    def beaten_by(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Where a score with its id would enter the lists of ``searches``."""
        worst, last = self.scores[searches, -1], self.ids[searches, -1]
        return (scores > worst) | (scores == worst) & (ids < last)

    def add(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge (search, score, id) entries into the lists."""
        if not len(searches):
            return
        touched, search = np.unique(searches, return_inverse=True)
        search = np.concatenate([search, np.repeat(np.arange(len(touched)), self.kept)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, ~scores, search))  # ~ turns the order round without overflow
        search, scores, ids = search[order], scores[order], ids[order]
        starts = np.searchsorted(search, np.arange(len(touched)))
        place = np.arange(len(search)) - starts[search]
        keep = place < self.kept
        self.scores[touched[search[keep]], place[keep]] = scores[keep]
        self.ids[touched[search[keep]], place[keep]] = ids[keep]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(search, id, score) of everything kept."""
        search, place = np.nonzero(self.scores > _NONE)
        return search, self.ids[search, place], self.scores[search, place]


def walk_list(anchors: np.ndarray, cluster: Cluster, ids: np.ndarray, vectors: np.ndarray,
              visit: Callable[[np.ndarray, np.ndarray, np.ndarray], None],
              needed: Callable[[np.ndarray], np.ndarray]) -> None:
    """Show a cluster's members all candidates that may still matter to them.

    ``visit(members, rows, scores)`` gets the exact scores of a stretch of the
    list; ``needed(members)`` says which score a further candidate must at least
    have to change a member's result.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    cosines = np.clip(vectors @ cluster.centre / np.where(lengths > 0, lengths, 1), -1, 1)
    # Angles from rounded cosines are off by less than 1e-7.
    apart = np.maximum(np.arccos(cosines) - cluster.angle - 1e-6, 0)
    bounds = lengths * (np.cos(apart) + 1e-9)
    order = np.lexsort((ids, -bounds))
    bounds = bounds[order]
    members = cluster.members
    reach = np.linalg.norm(anchors[members].astype(np.float64), axis=1)
    at, step = 0, FIRST_STEP
    while at < len(order) and len(members):
        rows = order[at:at + step]
        visit(members, rows, products(anchors[members], vectors[rows]))
        at, step = at + step, min(2 * step, LAST_STEP)
        if at < len(order):
            going = reach * bounds[at] + 1e-6 * np.abs(reach * bounds[at]) + 1 >= needed(members)
            members, reach = members[going], reach[going]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, vectors) of up to about SLICE_ROWS candidates at a time."""
    held, size = [], 0

    def joined():
        table = pa.Table.from_batches(held).combine_chunks()
        vectors = table.column(2).chunk(0).flatten().to_numpy().reshape(table.num_rows, -1)
        return table.column(0).to_numpy(), table.column(1).to_numpy(), vectors.astype(np.float64)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= SLICE_ROWS:
            yield joined()
            held, size = [], 0
    if held:
        yield joined()


def _search(candidates: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Best], kept: int) -> DataFrame:
    """(search, id, score, rank): the best of each search over all tasks."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = run(batches).entries()
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["search", "id", "score"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return candidates.mapInArrow(task, "search long, id long, score long").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= kept)


def _mine(candidates: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, positives: int,
          negatives: int, band: tuple[int, int]) -> DataFrame:
    """The hard negatives of one bounded set of anchors."""
    spark = candidates.sparkSession
    asked = spark.sparkContext.broadcast((ids, labels, vectors, cluster_anchors(vectors)))

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Best:
        own_ids, own_labels, anchors, clusters = asked.value
        best = Best(len(anchors), positives)
        for row_ids, row_labels, rows in _slices(batches):
            def visit(members, at, scores):
                wanted = own_labels[members, None] == row_labels[at]
                wanted &= own_ids[members, None] != row_ids[at]
                wanted &= best.beaten_by(members[:, None], scores, row_ids[at])
                m, r = np.nonzero(wanted)
                best.add(members[m], scores[m, r], row_ids[at[r]])

            for cluster in clusters:
                walk_list(anchors, cluster, row_ids, rows, visit, lambda members: best.scores[members, -1])
        return best

    found = _search(candidates, find_positives, positives).toPandas().sort_values(["search", "rank"])
    score = np.full((len(ids), positives), _NONE)
    named = np.zeros((len(ids), positives), np.int64)
    score[found["search"], found["rank"] - 1] = found["score"]
    named[found["search"], found["rank"] - 1] = found["id"]
    # Whole scores s with low * p <= 100 * s <= high * p; no s satisfies both if p is negative.
    least, most = -(-band[0] * np.where(score > _NONE, score, -1) // 100), band[1] * np.where(score > _NONE, score, -1) // 100
    bands = spark.sparkContext.broadcast((least, most))

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Best:
        _, own_labels, anchors, clusters = asked.value
        least, most = bands.value
        searched = least <= most
        best = Best(least.size, negatives)
        numbers = np.arange(least.size).reshape(least.shape)

        def needed(members):
            worst = np.maximum(best.scores[numbers[members], -1], least[members])
            return np.where(searched[members], worst, _LAST).min(axis=1)

        for row_ids, row_labels, rows in _slices(batches):
            def visit(members, at, scores):
                other = own_labels[members, None] != row_labels[at]
                for place in range(least.shape[1]):
                    search = numbers[members, place]
                    wanted = other & (scores >= least[members, place, None]) & (scores <= most[members, place, None])
                    wanted &= best.beaten_by(search[:, None], scores, row_ids[at])
                    m, r = np.nonzero(wanted)
                    best.add(search[m], scores[m, r], row_ids[at[r]])

            for cluster in clusters:
                walk_list(anchors, cluster, row_ids, rows, visit, needed)
        return best

    anchor, place = np.nonzero(score > _NONE)
    pairs = spark.createDataFrame(
        list(zip((anchor * positives + place).tolist(), ids[anchor].tolist(), named[anchor, place].tolist(),
                 score[anchor, place].tolist())), "search long, anchor_id long, positive_id long, positive_score long")
    return _search(candidates, find_negatives, negatives).join(pairs, "search").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND, anchors_per_scan: int = ANCHORS_PER_SCAN) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), rank from 1 for each positive.

    Both tables hold (id long, label int, vector array of whole numbers), without
    nulls. Vectors are compared with those of the same number of components.
    Scores are inner products; the highest come first, ties by smaller id. An
    anchor's positives are the best other ids of its label; its negatives are the
    best rows of other labels that score between ``band`` percent of the
    positive. A candidate delivered twice ranks twice, an anchor delivered twice is searched once.
    Anchors are sent to the tasks ``anchors_per_scan`` at a time, each such part taking two scans of ``vectors``.
    """
    groups = anchors.groupBy(F.size("vector").alias("width")).count().collect()
    out = None
    for width, count in sorted(map(tuple, groups)):
        same = vectors.where(F.size("vector") == width).select("id", "label", "vector")
        parts = math.ceil(count / anchors_per_scan)
        for part in range(parts):
            rows = anchors.where((F.size("vector") == width) & (F.pmod(F.xxhash64("id"), F.lit(parts)) == part)).select(
                "id", "label", "vector").distinct().orderBy("id").toPandas()
            if rows.empty or not width:
                continue
            found = _mine(same, rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"]).astype(np.int64),
                          positives, negatives, band)
            out = found if out is None else out.unionByName(found)
    if out is None:
        long = lambda name: F.lit(0).cast("long").alias(name)
        return vectors.limit(0).select(long("anchor_id"), long("positive_id"), F.lit(0).alias("rank"), long("negative_id"),
                                       long("positive_score"), long("negative_score"))
    return out


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(id, label, vector) with each component as floor(scale * x).

    Rows with a null id or label, a null vector, or a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                            & finite).select(F.col("vec_id").alias("id"), "label", whole.alias("vector"))


def mine_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh first moves on to the next label."""
    rows = whole_vectors(read_table(spark, input_dir, "embeddings", "vec_id", "embedding", "label"))
    moved = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = checkpointed(rows.withColumn("label", moved.cast("int")))
    return hard_negatives(rows, rows.where(F.col("id") % ANCHOR_EVERY == 0))
