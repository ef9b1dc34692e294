"""Byte-pair encoding and decoding of documents by a public tokeniser file.

Merging a word means joining its lowest-ranked neighbouring pair, the leftmost of
equals, until no pair has a rank. The ranks of all neighbouring pairs lie in a
segment tree: its root names the next merge and a merge changes three leaves, so
a word of n bytes costs n log n steps, however long it is. Each worker keeps the
ids of words it has met, so a common word is merged once.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alphapanel.llm.runtime import read_table, text_slices

# Contractions, words, numbers, signs and white space, each with the blank before it.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ASCII_SPLIT = re.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+""", re.ASCII)
# Scripts whose letters and numbers are the same in every recent version of Unicode.
_SETTLED = re.compile("[\u0000-\u0557\u0900-\u0c5b\u2000-\u206f\u3000-\ua7cd\uac00-\uffff]*")
KEPT_WORDS = 400_000
SLICE_BYTES = 4_000_000
MOST_PAIRS = 64
_PLACE_BITS = 40
_PLACE = (1 << _PLACE_BITS) - 1
_NO_MERGE = 1 << 62
_NO_RANK = 1 << 40


def default_vocabulary() -> str:
    """The byte-level tokeniser file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def merge_symbols(symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]) -> list[int]:
    """Join neighbouring symbols, lowest rank and then leftmost first, until no pair has a rank.

    ``merges`` gives rank times 2**40, and the joined symbol, of each pair. Node 1 is the tree's
    root and node ``size + i`` the leaf of the pair that starts at place i; a leaf holds
    its pair's rank and place in one number.
    """
    count = len(symbols)
    if count < 2:
        return symbols
    size = 1 << (count - 2).bit_length()
    found = list(map(merges.get, zip(symbols, symbols[1:])))
    tree = [_NO_MERGE] * size + [pair[0] | place if pair else _NO_MERGE for place, pair in enumerate(found)]
    tree += [_NO_MERGE] * (2 * size - len(tree))
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    while (first := tree[1]) != _NO_MERGE:
        at = first & _PLACE
        gone = after[at]
        follows = after[at] = after[gone]
        symbols[at] = merges[symbols[at], symbols[gone]][1]
        symbols[gone] = -1
        changed = [(gone, None)] if follows < count else []
        if follows < count:
            before[follows] = at
            changed.append((at, merges.get((symbols[at], symbols[follows]))))
        else:
            changed.append((at, None))
        if at:
            changed.append((before[at], merges.get((symbols[before[at]], symbols[at]))))
        for place, pair in changed:
            node = size + place
            least = pair[0] | place if pair else _NO_MERGE
            while tree[node] != least:
                tree[node] = least
                if node == 1:
                    break
                other = tree[node ^ 1]
                if other < least:
                    least = other
                node >>= 1
    return [s for s in symbols if s >= 0]


class Vocabulary(dict):
    """Token ids of a byte-level tokeniser file; as a mapping, the packed ids of the words met so far."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as lines:
            spec = json.load(lines)
        model = spec["model"]
        if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path} has added tokens that depend on their neighbours")
        self.path = path
        ids = model["vocab"]
        letters = byte_letters()
        self.byte_ids = np.array([ids[letter] for letter in letters])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.joined = np.array([ids[left + right] for left, right in pairs])
        self.blank = max(ids.values()) + 1  # in no pair, so nothing merges with it
        keys = np.array([ids[left] * self.blank + ids[right] for left, right in pairs])
        self.merges = {(int(k // self.blank), int(k % self.blank)): (rank << _PLACE_BITS, int(new))
                       for rank, (k, new) in enumerate(zip(keys, self.joined))}
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        value = {letter: byte for byte, letter in enumerate(letters)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(value[c] for c in token) for token, i in ids.items()}
        self.token_bytes |= {i: token.encode() for token, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.added else None
        self.forget()

    def forget(self) -> None:
        """Drop the words met so far; added tokens stay."""
        self.clear()
        self.update({token: array("i", [i]).tobytes() for token, i in self.added.items()})

    def __missing__(self, word: str) -> bytes:
        symbols = self.byte_ids[np.frombuffer(word.encode("utf-8", "surrogatepass"), np.uint8)].tolist()
        return array("i", merge_symbols(symbols, self.merges)).tobytes()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of symbols; those without one get _NO_RANK."""
        keys = left * self.blank + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (right < self.blank), self.pair_ranks[at], _NO_RANK)

    def learn(self, words: Iterable[str]) -> None:
        """Merge many new words at once; those of over 65 bytes are left for when they are asked for."""
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode("utf-8", "surrogatepass")
            if len(raw) <= MOST_PAIRS + 1:
                by_size.setdefault(1 << max(0, len(raw) - 2).bit_length(), []).append((word, raw))
        for size, group in by_size.items():
            lengths = np.array([len(raw) for _, raw in group])
            symbols = np.full((len(group), size + 2), self.blank)
            symbols[np.arange(size + 2) < lengths[:, None]] = self.byte_ids[
                np.frombuffer(b"".join(raw for _, raw in group), np.uint8)]
            self._merge_rows(symbols, size)
            held = symbols != self.blank
            packed, ends = symbols[held].astype(np.int32).tobytes(), (np.cumsum(held.sum(axis=1)) * 4).tolist()
            self.update((word, packed[start:end]) for (word, _), start, end in zip(group, [0, *ends], ends))

    def _merge_rows(self, symbols: np.ndarray, size: int) -> None:
        """``merge_symbols`` on every row of a matrix, one merge of each row at a time.

        Rows have up to size + 1 symbols and end in blanks; joined symbols become blanks too.
        """
        places = np.arange(size)
        tree = np.full((len(symbols), 2 * size), _NO_RANK * MOST_PAIRS)
        tree[:, size:] = self._ranks(symbols[:, :size], symbols[:, 1:size + 1]) * MOST_PAIRS + places
        width = size
        while width > 1:
            tree[:, width // 2:width] = np.minimum(tree[:, width:2 * width:2], tree[:, width + 1:2 * width:2])
            width //= 2
        after = np.tile(np.minimum(np.arange(1, size + 3), size + 1), (len(symbols), 1))
        before = np.tile(np.arange(-1, size + 1), (len(symbols), 1))
        rows = np.arange(len(symbols))
        while len(rows := rows[tree[rows, 1] < _NO_RANK * MOST_PAIRS]):
            rank, at = np.divmod(tree[rows, 1], MOST_PAIRS)
            gone = after[rows, at]
            follows = after[rows, gone]
            symbols[rows, at] = new = self.joined[rank]
            symbols[rows, gone] = self.blank
            after[rows, at] = follows
            before[rows, follows] = at
            ahead = np.where(at > 0, before[rows, at], at)
            right = self._ranks(new, symbols[rows, follows])
            left = np.where(at > 0, self._ranks(symbols[rows, ahead], new), right)
            nodes = [size + np.minimum(gone, size - 1), size + at, size + ahead]
            for node, ranks in zip(nodes, (_NO_RANK, right, left)):
                tree[rows, node] = ranks * MOST_PAIRS + node - size
            for _ in range(size.bit_length() - 1):
                nodes = [node >> 1 for node in nodes]
                for node in nodes:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def words(self, text: str) -> list[str]:
        """The stretches of a text that are merged on their own, and its added tokens."""
        if self._added and self._added.search(text):
            return [word for part in self._added.split(text)
                    for word in ([part] if part in self.added else self.words(part))]
        if text.isascii():
            return _ASCII_SPLIT.findall(text)
        if _SETTLED.fullmatch(text):
            return _split_pattern().findall(text)
        return [text[a:b] for _, (a, b) in _library_splitter(self.path).pre_tokenize_str(text)]

    def pack(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as 32-bit integers; a null text has none."""
        split = [self.words(text or "") for text in texts]
        if len(self) > KEPT_WORDS:
            self.forget()
        self.learn(set().union(*split).difference(self))
        return [b"".join(map(self.__getitem__, words)) for words in split]

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; the strings of added tokens get the ids of those."""
        return np.frombuffer(self.pack([text])[0], np.int32).tolist()

    def decode(self, ids: list[int] | None) -> str:
        """The text of a list of ids; bytes that are not UTF-8 become U+FFFD, ids outside the vocabulary nothing."""
        return b"".join(self.token_bytes.get(i, b"") for i in ids or ()).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _split_pattern():
    import regex

    return regex.compile(_SPLIT)


@functools.lru_cache(maxsize=2)
def _library_splitter(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).pre_tokenizer


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The tokeniser file, loaded once per worker."""
    return Vocabulary(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """The rows of ``docs`` with column ``ids`` (array of int) in place of ``text``.

    Null and empty texts get an empty array. Other columns pass through, repeated
    rows stay, and a column already named ``ids`` is replaced.
    """
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, ids)], docs[text].alias("_text"))
    schema = T.StructType(kept.schema.fields[:-1]).add(ids, T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path)
        for batch in text_slices(batches, "_text", SLICE_BYTES):
            packed = known.pack(batch.column(batch.num_columns - 1).to_pylist())
            ends = np.cumsum([0, *map(len, packed)]) // 4
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            found = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], ids])

    return kept.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """The rows of ``encoded`` with column ``text``, the text of their ``ids``; null ids give an empty text."""
    kept = encoded.select(*[F.col(f"`{c}`") for c in encoded.columns if c not in (text, ids)], encoded[ids])
    schema = T.StructType([*kept.schema.fields, T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(path).token_bytes
        table = np.array([known.get(i, b"") for i in range(max(known, default=0) + 1)], object)
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            texts = []
            for row in range(batch.num_rows):
                found = column[row].values
                found = found.drop_null().to_numpy() if found is not None else np.empty(0, np.int32)
                found = found[(found >= 0) & (found < len(table))]
                texts.append(b"".join(table[found].tolist()).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return kept.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, input_dir: str, path: str | None = None) -> DataFrame:
    """Token count, and digests of the ids and of the text they decode to, of every document.

    n_tokens counts the ids; ids_sha256 is taken over the decimal ids joined by
    commas, decoded_sha256 over the decoded text in UTF-8.
    """
    path = path or default_vocabulary()
    docs = read_table(spark, input_dir, "documents", "doc_id", "text")
    return decode_ids(encode_texts(docs, path).select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                                                      F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256")),
                      path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
