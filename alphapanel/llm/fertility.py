"""Quality rules from tokeniser fertility: how well a public vocabulary fits a text.

A vocabulary trained on ordinary text splits ordinary text into few, varied
tokens. Markup debris, shouting, encoded data and looping text show up as few
characters per token, many raw-byte tokens or low token entropy. Each text is
judged by the bands of its main script.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphapanel.llm.runtime import checkpointed, read_table, text_slices

# Code-point ranges of the scripts that have their own bands, as (name, first, last).
SCRIPT_RANGES = (
    ("latin", 0x41, 0x5A), ("latin", 0x61, 0x7A), ("latin", 0xC0, 0x24F), ("greek", 0x370, 0x3FF),
    ("cyrillic", 0x400, 0x52F), ("hebrew", 0x590, 0x5FF), ("arabic", 0x600, 0x6FF), ("devanagari", 0x900, 0x97F),
    ("kana", 0x3040, 0x30FF), ("han", 0x4E00, 0x9FFF), ("hangul", 0xAC00, 0xD7AF),
)
SCRIPTS = tuple(dict.fromkeys(name for name, _, _ in SCRIPT_RANGES))

# Per script: least characters per token, largest share of byte-fallback tokens, least token entropy
# as a share of the most that a text of that many tokens (1,024 at most) can have.
DEFAULT_BANDS: dict[str, tuple[float, float, float]] = {
    "latin": (1.2, 0.10, 0.45), "greek": (0.9, 0.25, 0.40), "cyrillic": (1.1, 0.10, 0.45),
    "hebrew": (0.8, 0.25, 0.40), "arabic": (0.8, 0.25, 0.40), "devanagari": (0.6, 0.40, 0.35),
    "kana": (0.6, 0.40, 0.45), "han": (0.5, 0.60, 0.45), "hangul": (0.4, 0.80, 0.35), "other": (0.4, 0.90, 0.30),
}
# A text is also rejected if its characters per token lie this many deviations, and this share, below the
# median of its language. One deviation is the spread of token lengths over the root of the token count.
MAX_DEVIATIONS = 5.0
MIN_SHARE_OF_MEDIAN = 0.95
LEAST_SPREAD = 1.0
ENTROPY_TOKENS = 1024
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 500_000  # text encoded at a time: its token ids take some ten times as much memory

RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, script string, n_tokens long, chars_per_token double, byte_share double, token_entropy double"
)


@functools.lru_cache(maxsize=2)
def _vocabulary(path: str):
    """The vocabulary and a flag per id that marks raw-byte tokens; loaded once per worker."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.fromiter((model.is_byte(i) for i in range(model.vocab_size())), bool, model.vocab_size())


def _script_of(text: str) -> str:
    """The script with the most letters; ``other`` without any."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = dict.fromkeys(SCRIPTS, 0)
    for name, first, last in SCRIPT_RANGES:
        counts[name] += int(np.count_nonzero((points >= first) & (points <= last)))
    best = max(counts, key=counts.get)
    return best if counts[best] else "other"


def _repeated_words(words: list[bytes]) -> int:
    """Words covered by windows of eight words that occur twice or more in the text."""
    count = len(words) - REPEAT_WINDOW + 1
    if count < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    # Rank doubling: equal ranks mean equal runs of 1, 2, 4, then 8 words, without hashing.
    width = 1
    while width < REPEAT_WINDOW:
        paired = ids[:-width] * (int(ids.max()) + 1) + ids[width:]
        ids = np.unique(paired, return_inverse=True)[1]
        width *= 2
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    seen: set[str] = set()
    repeats = 0
    for line in lines:
        if line in seen:
            repeats += bool(line.encode("utf-8", "surrogatepass").split())
        seen.add(line)
    return repeats


def measure(text: str | None, ids: list[int], is_byte: np.ndarray,
            bands: Mapping[str, tuple[float, float, float]]) -> tuple:
    """All figures and the verdict for one text; the order is that of RESULT_SCHEMA."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n_words = len(words)
    chars = len(text) - sum(raw.count(c) for c in WHITE_SPACE)
    symbols = sum(raw.count(c) for c in SYMBOLS)
    repeated = _repeated_words(words)
    base_failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * n_words
    tokens = np.asarray(ids, np.int64)
    per_token = byte_share = entropy = 0.0
    script = _script_of(text)
    if len(tokens):
        per_token = chars / len(tokens)
        byte_share = float(np.count_nonzero(is_byte[tokens])) / len(tokens)
        share = np.unique(tokens, return_counts=True)[1] / len(tokens)
        most = np.log2(min(len(tokens), ENTROPY_TOKENS))
        entropy = min(1.0, float(-(share * np.log2(share)).sum() / most)) if most else 0.0
    least_chars, most_bytes, least_entropy = bands.get(script, bands["other"])
    fits = per_token >= least_chars and byte_share <= most_bytes and entropy >= least_entropy
    return (n_words, chars, symbols, _repeated_lines(text), repeated, base_failed, not base_failed and fits,
            script, len(tokens), per_token, byte_share, entropy)


def score_fertility(docs: DataFrame, vocabulary: str, bands: Mapping[str, tuple[float, float, float]] | None = None,
                    columns: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Judge every text by its tokeniser fertility; one output row per input row, no shuffle.

    ``columns`` are carried along and the figures of RESULT_SCHEMA follow them.
    A null text counts as empty; texts without words fail the base rules. An
    empty table gives an empty result.
    """
    bands = {**DEFAULT_BANDS, **(bands or {})}
    kept = docs.select(*columns, docs[text].alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[:-1])
    names = [part.split()[0] for part in RESULT_SCHEMA.split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, is_byte = _vocabulary(vocabulary)
        for batch in text_slices(batches, "_text", SLICE_BYTES):
            texts = batch.column(batch.num_columns - 1).to_pylist()
            ids = model.encode([t or "" for t in texts], num_threads=1)
            rows = [measure(t, i, is_byte, bands) for t, i in zip(texts, ids)]
            figures = [pa.array(values) for values in zip(*rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *figures], [*batch.schema.names[:-1], *names])

    return kept.mapInArrow(judge, f"{schema}, {RESULT_SCHEMA}")


def reject_outliers(scored: DataFrame, language: str = "lang") -> DataFrame:
    """Turn ``kept`` off where a text's fertility falls far below its language's.

    The median and spread of each language come from every text that passes the
    base rules, copies counted once. Texts without a language form a group.
    """
    group = F.coalesce(F.col(language), F.lit("und"))
    distinct = scored.where("not base_failed and n_tokens > 0").groupBy(
        group.alias("of"), "n_tokens", "chars_per_token").agg(F.lit(1).alias("one"))
    medians = distinct.groupBy("of").agg(F.percentile_approx("chars_per_token", 0.5, 10000).alias("median_chars"))
    offset = F.abs(F.col("chars_per_token") - F.col("median_chars")) * F.sqrt("n_tokens")
    bands = distinct.join(medians, "of").groupBy(F.col("of").alias("_band"), "median_chars").agg(F.greatest(
        F.lit(LEAST_SPREAD), 1.4826 * F.percentile_approx(offset, 0.5, 10000)).alias("spread"))
    below = F.col("median_chars") - F.col("chars_per_token")
    outlier = (below * F.sqrt("n_tokens") > MAX_DEVIATIONS * F.col("spread")) & (
        F.col("chars_per_token") < MIN_SHARE_OF_MEDIAN * F.col("median_chars"))
    judged = scored.join(bands, group == F.col("_band"), "left")
    return judged.withColumn("kept", F.col("kept") & ~F.coalesce(outlier, F.lit(False))).select(*scored.columns)


def default_vocabulary() -> str:
    """The byte-fallback vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def judge_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fertility figures and verdict of every document."""
    docs = read_table(spark, input_dir, "documents", "doc_id", "lang", "text")
    scored = checkpointed(score_fertility(docs, default_vocabulary(), columns=("doc_id", "lang")))
    return reject_outliers(scored).drop("lang")
