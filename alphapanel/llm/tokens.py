"""Token ids of documents and their loss-free cut into pieces that fit a training sequence."""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from alphapanel.llm.runtime import text_slices

SEQUENCE_TOKENS = 1024
END_ID = 2
# How a byte-level vocabulary cuts text before merging: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks() -> str:
    """The byte-level vocabulary, as ranks, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


END_OF_TEXT = "<|endoftext|>"  # has the id after the last rank


@functools.lru_cache(maxsize=2)
def encoder(path: str):
    """Encoder for a rank file, loaded once per worker; a text may hold the string of the end-of-text token."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def document_ids(text: str | None, path: str, end_id: int = END_ID) -> np.ndarray:
    """Ids of a whole text and the end id; a null text is just the end id."""
    text = text or ""
    known = encoder(path)
    ids = known.encode(text, allowed_special="all") if END_OF_TEXT in text else known.encode_ordinary(text)
    return np.array([*ids, end_id], "<u4")


def cut(length: int, limit: int) -> list[tuple[int, int]]:
    """(start, stop) of the pieces of ``length`` tokens: full pieces, but for a shorter first one."""
    first = length % limit or min(length, limit)
    edges = [0, *range(first, length + 1, limit)]
    return list(zip(edges[:-1], edges[1:]))


def pieces(batches: Iterator[pa.RecordBatch], path: str, limit: int) -> Iterator[tuple[int | None, int, int, np.ndarray]]:
    """(doc_id, piece, start, ids) of (doc_id, text) batches."""
    for batch in text_slices(batches):
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = document_ids(text, path)
            for number, (start, stop) in enumerate(cut(len(ids), limit)):
                yield doc_id, number, start, ids[start:stop]


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
