"""Language identification per word: scripts narrow the candidates, Viterbi labels the spans.

Each word gets a score per language from the character n-grams of all training
texts. A switching penalty then decides where a text changes language, so that
one foreign-looking word does not break a span but a foreign passage does.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alphapanel.llm.fertility import SCRIPT_RANGES, SCRIPTS
from alphapanel.llm.runtime import read_table, text_slices

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 16
LONGEST_GRAM = 4
SWITCH_PENALTY = 6.0
WORD_WEIGHT = 3.0
LEAST_SCRIPT_SHARE = 0.01
KNOWN_WORDS = 400_000
UNKNOWN = "und"

CRC_STEPS = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_STEPS = CRC_STEPS >> 1 ^ (CRC_STEPS & 1) * np.uint32(0xEDB88320)


def blank_number_signs(text: str) -> str:
    """The text with a space for each fraction, superscript and the like, which patterns take for letters.

    Few texts have any, and testing whole words for them is far cheaper than a pattern that names them all.
    """
    if text.isascii() or "".join(WORD.findall(text)).isalpha():
        return text
    return WORD.sub(lambda m: "".join(c if c.isalpha() else " " for c in m[0]), text)


def last_letter(text: str) -> int:
    """Place after the last word of a text that has one."""
    end = len(text)
    while not text[end - 1].isalpha():
        end -= 1
    return end


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the byte n-grams of lower-case words, edges marked, one word after the other; and each word's count.

    A bucket comes from the n-gram's CRC-32. All words' bytes are taken at once, and each n-gram goes on from the shorter one.
    """
    marked = [f" {word} ".encode("utf-8", "surrogatepass") for word in words]
    lengths = np.fromiter(map(len, marked), np.int64, len(marked))
    counts = 1 + sum(np.maximum(lengths - n + 1, 0) for n in range(2, LONGEST_GRAM + 1))
    ends = np.cumsum(counts)
    buckets = np.empty(counts.sum(), np.int64)
    buckets[ends - 1] = np.fromiter(map(zlib.crc32, marked), np.int64, len(marked))
    text = np.frombuffer(b"".join(marked), np.uint8)
    place = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = np.repeat(lengths, lengths) - place
    target = np.repeat(ends - counts, lengths) + place
    state = np.full(len(text), 0xFFFFFFFF, np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        size = max(len(text) - n + 1, 0)
        state = CRC_STEPS[(state[:size] ^ text[n - 1:]) & 0xFF] ^ (state[:size] >> 8)
        if n > 1:
            fits = np.flatnonzero(left[:size] >= n)
            buckets[target[fits]] = ~state[fits]
            target += np.repeat(np.maximum(lengths - n + 1, 0), lengths)
    return buckets % BUCKETS, counts


def word_script(word: str) -> int:
    """Number of the script of a word's first letter that has one; the count of scripts for none."""
    for letter in word[:4]:
        point = ord(letter)
        for name, first, last in SCRIPT_RANGES:
            if first <= point <= last:
                return SCRIPTS.index(name)
    return len(SCRIPTS)


@dataclass
class LanguageModel:
    """Log shares of n-grams and of scripts per language; both bounded by their bucket counts."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray
    penalty: float = SWITCH_PENALTY
    _rows: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Evidence per word and language, 0 for the likeliest; languages not written in a word's script trail far."""
        words = [w.lower() for w in words]
        buckets, counts = word_grams(words)
        means = np.add.reduceat(self.gram_scores[buckets], np.cumsum(counts) - counts, axis=0)
        means *= WORD_WEIGHT / counts[:, None]
        candidates = self.uses_script[np.fromiter(map(word_script, words), np.int64, len(words))]
        scores = np.where(candidates, means, means.min(axis=1, keepdims=True) - self.penalty)
        scores -= scores.max(axis=1, keepdims=True)
        return np.where(candidates.any(axis=1, keepdims=True), scores, 0).astype(np.float32)

    def _know(self, texts: list[list[str]]) -> None:
        """Score the words of these texts that are not known yet, all at once."""
        if len(self._rows) > KNOWN_WORDS:
            self._rows, self._scores = {}, None
        new = list(set().union(*texts) - self._rows.keys())
        if new:
            self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
            scores = self.word_scores(new)
            self._scores = scores if self._scores is None else np.concatenate([self._scores, scores])

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The likeliest language number of every word of every text, all texts side by side."""
        self._know(texts)
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order])
        rows = [np.fromiter(map(self._rows.__getitem__, texts[i]), np.int64, len(texts[i])) for i in order]
        if not len(lengths) or not lengths[0]:
            return [np.empty(0, np.int64) for _ in texts]
        scores = self._scores
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
        first = np.concatenate([[0], np.cumsum(active)])
        by_step = np.empty(first[-1], np.int64)
        for k, r in enumerate(rows):
            by_step[first[:len(r)] + k] = r
        stayed = np.empty((first[-1], len(self.languages)), bool)
        best = np.empty(first[-1], np.int64)
        total = np.zeros((len(texts), len(self.languages)), np.float32)
        for step, n in enumerate(active.tolist()):
            part = slice(first[step], first[step + 1])
            now = total[:n]
            best[part] = now.argmax(axis=1)
            jump = now.max(axis=1, keepdims=True) - self.penalty
            stayed[part] = now >= jump
            np.maximum(now, jump, out=now)
            now += scores[by_step[part]]
        state = total.argmax(axis=1)
        path = np.empty(first[-1], np.int64)
        for step in range(len(active) - 1, -1, -1):
            n = active[step]
            part = slice(first[step], first[step + 1])
            now = state[:n]
            path[part] = now
            if step:
                state[:n] = np.where(stayed[part][np.arange(n), now], now, best[part])
        out: list[np.ndarray] = [np.empty(0, np.int64)] * len(texts)
        for k, i in enumerate(order):
            out[i] = path[first[:lengths[k]] + k]
        return out


def fit_languages(examples: DataFrame, penalty: float = SWITCH_PENALTY) -> LanguageModel:
    """Count the n-grams of all (text, lang) rows; only the bounded count tables reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        grams: dict[str, np.ndarray] = {}

        def fold() -> None:
            for lang, counter in words.items():
                if not counter:
                    continue
                held = grams.setdefault(lang, np.zeros(BUCKETS + len(SCRIPTS) + 1))
                found, times = [w.lower() for w in counter], np.fromiter(counter.values(), np.int64, len(counter))
                buckets, counts = word_grams(found)
                held[:BUCKETS] += np.bincount(buckets, np.repeat(times, counts), BUCKETS)
                scripts, sizes = (np.fromiter(map(f, found), np.int64, len(found)) for f in (word_script, len))
                held[BUCKETS:] += np.bincount(scripts, times * sizes, len(SCRIPTS) + 1)
            words.clear()

        for batch in text_slices(batches):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update(WORD.findall(blank_number_signs(text)))
            if sum(map(len, words.values())) > KNOWN_WORDS:
                fold()
        fold()
        for lang, held in grams.items():
            used = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(held[used])], ["lang", "bucket", "n"])

    rows = examples.where("text is not null and lang is not null").select("text", "lang").mapInArrow(
        count, "lang string, bucket long, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    counts[rows["bucket"], rows["lang"].map({lang: i for i, lang in enumerate(languages)})] = rows["n"]
    grams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    uses = scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1)
    uses[-1] = True
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), uses, penalty)


def label_languages(docs: DataFrame, model: LanguageModel, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """lang_pred, score and spans of every text; no shuffle.

    lang_pred is the language of most letters and score its share of them. A
    null text or one without letters is ``und`` with score 0 and no spans. Spans
    are (lang, start, length) in characters, from first to last word. With no
    language learned, every text is ``und``.
    """
    kept = docs.select(*columns, docs["text"].alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])
    span_type = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
    names = model.languages

    def judge(text: str, words: list[str], path: np.ndarray) -> tuple[str, float, list[dict]]:
        if not words or not names:
            return UNKNOWN, 0.0, []
        if (path == path[0]).all():  # most texts: one span from the first word to the last
            start = WORD.search(text).start()
            return names[path[0]], 1.0, [{"lang": names[path[0]], "start": start, "length": last_letter(text) - start}]
        letters = np.bincount(path, weights=[len(w.lower()) for w in words], minlength=len(names))
        top = int(letters.argmax())
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1, [len(path)]])
        places = [m.span() for m in WORD.finditer(text)]
        spans = [{"lang": names[path[a]], "start": places[a][0], "length": places[b - 1][1] - places[a][0]}
                 for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        return names[top], float(letters[top] / letters.sum()), spans

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "_text"):
            texts = [blank_number_signs(t or "") for t in batch.column(batch.num_columns - 1).to_pylist()]
            words = [WORD.findall(t) for t in texts]
            paths = model.label(words) if names else [np.empty(0, np.int64)] * len(texts)
            found = [judge(*x) for x in zip(texts, words, paths)]
            arrays = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                      pa.array([f[2] for f in found], span_type)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *arrays], [*batch.schema.names[:-1], "lang_pred", "score", "spans"])

    return kept.mapInArrow(run, f"{schema}, lang_pred string, score double, "
                                "spans array<struct<lang: string, start: bigint, length: bigint>>")


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold of a row from the CRC-32 of its id; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def identify_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Language of every document; one fifth of them is held out from learning."""
    docs = read_table(spark, input_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", fold_of(F.col("doc_id"), 5) == 0)
    model = fit_languages(docs.where("not held_out"))
    return label_languages(docs, model, ("doc_id", "held_out"))
