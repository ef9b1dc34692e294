"""Text quality from labelled examples: a linear support-vector model over Naive Bayes scaled n-grams.

Every text becomes a set of n-gram indicators: character trigrams, runs of
character classes, words and word pairs, each once for being there and once
more for being frequent. Indicators are scaled by their log-count ratio between
the classes over the labelled texts; a hinge-loss model is then fitted to a
part of them by dual coordinate descent and its margin mapped to 0..1. Both learn
from a bounded number of texts, so that only their ids are sent to the tasks and no text is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphapanel.llm.language import fold_of
from alphapanel.llm.runtime import checkpointed, read_table, text_slices

BUCKETS = 1 << 18
FREQUENT_SHARE = 0.02
LABELLED_ROWS = 24_000
SAMPLE_ROWS = 6_000
PASSES = 12
COST = 1.0
GOOD_FROM = 0.7

# Character class of each byte: letters by case, digits, white space; other ASCII signs stand for themselves.
_CLASSES = np.arange(256, dtype=np.uint64)
for _low, _high, _class in ((65, 90, 65), (97, 122, 97), (128, 255, 97), (48, 57, 48), (9, 13, 32)):
    _CLASSES[_low:_high + 1] = _class


def indicators(text: str | None) -> np.ndarray:
    """Sorted hash buckets of the n-gram indicators that hold for a text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    letters = np.frombuffer(raw, np.uint8).astype(np.uint64)
    classes = _CLASSES[letters.astype(np.int64)]
    classes = classes[np.flatnonzero(np.diff(classes, prepend=np.uint64(0)))] if len(classes) else classes
    words = np.fromiter(map(zlib.crc32, raw.split()), np.uint64)
    again = words[1:] == words[:-1]
    pairs = np.where(again, np.uint64(0), words[1:] * np.uint64(0x9E3779B1) + words[:-1])
    grams = [letters[:-2] << np.uint64(16) | letters[1:-1] << np.uint64(8) | letters[2:],
             classes[:-3] << np.uint64(24) | classes[1:-2] << np.uint64(16) | classes[2:-1] << np.uint64(8) | classes[3:],
             words, pairs]
    found = []
    for kind, codes in enumerate(grams):
        values, counts = np.unique(codes, return_counts=True)
        found += [values * np.uint64(8) + np.uint64(2 * kind),
                  values[counts >= FREQUENT_SHARE * len(codes)] * np.uint64(8) + np.uint64(2 * kind + 1)]
    mixed = np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed >> np.uint64(46)).astype(np.int64)


@dataclass
class QualityModel:
    """ratios scales the indicators, weights is the fitted direction; slope and offset map margins to 0..1."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        scaled = self.ratios[found]
        norm = float(np.sqrt((scaled * scaled).sum())) or 1.0
        return float((self.weights[found] * scaled).sum()) / norm + self.bias

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -30, 30))))


def _descend(examples: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, cost: float, passes: int,
             seed: int) -> QualityModel:
    """Hinge-loss model by dual coordinate descent; classes weigh the same, the bias is one more input of 1."""
    signs = np.where(good, 1.0, -1.0)
    share = max(good.mean(), 1e-9), max(1 - good.mean(), 1e-9)
    limits = cost * 0.5 / np.where(good, share[0], share[1])
    inputs = []
    for found in examples:
        scaled = ratios[found]
        inputs.append(scaled / (np.sqrt((scaled * scaled).sum()) or 1.0))
    weights, bias, duals = np.zeros(len(ratios)), 0.0, np.zeros(len(examples))
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(examples)):
            found, x = examples[i], inputs[i]
            gradient = signs[i] * (weights[found] @ x + bias) - 1
            before = duals[i]
            duals[i] = min(max(before - gradient / (x @ x + 1), 0.0), limits[i])
            step = (duals[i] - before) * signs[i]
            if step:
                weights[found] += step * x
                bias += step
    return QualityModel(ratios, weights, bias)


def _calibrate(model: QualityModel, margins: np.ndarray, good: np.ndarray) -> None:
    """Fit slope and offset of the logistic curve through unseen margins by Newton steps."""
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    targets = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (chance - targets) + 1e-3 * fit
        fit = fit - np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2), slope)
    model.slope, model.offset = float(max(fit[0], 1e-3)), float(fit[1])


def choose_labels(labels: DataFrame, most_rows: int = LABELLED_ROWS, seed: int = 29) -> DataFrame:
    """(doc_id, quality) of about ``most_rows`` labelled ids at most, chosen by a hash of the id.

    Each class gets half of them, or all it has. Rows without an id or label
    don't count; an id labelled more than once keeps its lowest label.
    """
    rows = labels.where("doc_id is not null and quality is not null")
    counts = dict(rows.groupBy(F.col("quality") > 0).count().collect())
    share = F.when(F.col("quality") > 0, min(1.0, most_rows / 2 / counts.get(True, 1))).otherwise(
        min(1.0, most_rows / 2 / counts.get(False, 1)))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000
    return rows.where(chosen).groupBy("doc_id").agg(F.min("quality").alias("quality"))


def fit_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, cost: float = COST, passes: int = PASSES,
                seed: int = 17) -> QualityModel:
    """Learn from (doc_id, text, quality) rows.

    Log-count ratios come from all rows. The support-vector step sees at most
    about ``sample_rows`` of them, chosen by a hash of the id; a quarter of
    those only calibrates the score. Without any row every text scores 0.5.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS + 1))
        for batch in text_slices(batches):
            for text, quality in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[int(quality > 0), indicators(text)] += 1
                held[int(quality > 0), BUCKETS] += 1
        used = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, held[:, used])], ["bucket", "bad", "good"])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [indicators(t).astype(np.int32).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], ["quality", "found"])

    rows = labelled.where("quality is not null")
    counts = rows.select("text", "quality").mapInArrow(count, "bucket long, bad double, good double").groupBy(
        "bucket").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    table = np.zeros((2, BUCKETS + 1))
    table[:, counts["bucket"]] = counts[["bad", "good"]].to_numpy().T
    totals, table = table[:, BUCKETS], table[:, :BUCKETS] + 1
    share = table / table.sum(axis=1, keepdims=True)
    ratios = np.where(table.sum(axis=0) > 2, np.log(share[1] / share[0]), 0.0)
    if not totals.all():
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0)
    # Both classes get half of the sample, or all they have.
    keep = F.lit(False)
    for quality, total in enumerate(totals):
        part = min(1.0, sample_rows / 2 / total)
        same = (F.col("quality") > 0) == F.lit(bool(quality))
        keep |= same & (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(part * 1_000_000))
    found = rows.where(keep).select("text", "quality").mapInArrow(sample, "quality int, found binary").collect()
    found.sort(key=lambda r: zlib.crc32(r.found))
    examples = [np.frombuffer(r.found, np.int32) for r in found]
    good = np.array([r.quality > 0 for r in found], bool)
    held = np.arange(len(found)) % 4 == 0
    if len(set(good[~held])) < 2 or len(set(good[held])) < 2:
        return _descend(examples, good, ratios, cost, passes, seed)
    model = _descend([e for e, h in zip(examples, held) if not h], good[~held], ratios, cost, passes, seed)
    _calibrate(model, np.array([model.margin(e) for e, h in zip(examples, held) if h]), good[held])
    return model


def score_quality(docs: DataFrame, model: QualityModel, columns: tuple[str, ...] = ("doc_id",),
                  good_from: float = GOOD_FROM) -> DataFrame:
    """score (0 to 1, higher is better) and predicted (1 from ``good_from``) of every whole text; null counts as empty."""
    kept = docs.select(*columns, docs["text"].alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            scores = np.array([model.score(indicators(t)) for t in batch.column(batch.num_columns - 1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(scores), pa.array((scores >= good_from).astype(np.int32))],
                [*batch.schema.names[:-1], "score", "predicted"])

    return kept.mapInArrow(run, f"{schema}, score double, predicted int")


def classify_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality score of every document; labels of one quarter of the ids are held out."""
    docs = read_table(spark, input_dir, "documents", "doc_id", "text")
    labels = choose_labels(read_table(spark, input_dir, "labels", "doc_id", "quality").where(fold_of(F.col("doc_id"), 4) != 2))
    model = fit_quality(checkpointed(docs.join(F.broadcast(labels), "doc_id")))
    return score_quality(docs.withColumn("held_out", fold_of(F.col("doc_id"), 4) == 2), model, ("doc_id", "held_out"))
