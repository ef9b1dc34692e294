import random

import numpy as np

from alphapanel.llm import substrings
from alphapanel.llm.runtime import least_places
from alphapanel.llm.suffixes import suffix_array


def test_suffix_array_equals_sorting():
    rng = random.Random(4)
    for size in (0, 1, 2, 7, 60):
        for letters in (1, 2, 5):
            for _ in range(20):
                text = [rng.randrange(letters) for _ in range(size)]
                assert suffix_array(text) == sorted(range(size), key=lambda i: text[i:])


def test_least_places_are_the_first_smallest():
    values = np.random.default_rng(3).integers(0, 9, 200).astype(np.uint64) << np.uint64(40)
    for span in (1, 2, 3, 16, 61, 200):
        plain = [i + int(values[i:i + span].argmin()) for i in range(len(values) - span + 1)]
        assert least_places(values, span).tolist() == plain


def test_later_windows_need_a_whole_window_in_common():
    rng = random.Random(5)
    sides = bytes(rng.randrange(97, 123) for _ in range(90))
    other = bytes(rng.randrange(65, 91) for _ in range(90))
    for common in (59, 60, 75):
        runs = [(7, 1, 0, 40, sides), (7, 2, 10, 40, sides[:common] + other[common:]), (8, 3, 0, 40, sides)]
        assert substrings.later_windows(runs + runs) == ([(2, 10, 10 + common + 40)] if common > 59 else [])


def _plain(texts, window=100):
    seen, out = set(), {}
    for doc_id in sorted(texts):
        raw = (texts[doc_id] or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - window + 1):
            part = raw[start:start + window]
            if part in seen:
                gone[start:start + window] = b"\1" * window
            seen.add(part)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g))
    return out


def test_removed_bytes_equal_brute_force(spark, monkeypatch):
    rng = random.Random(9)
    parts = ["".join(rng.choice("abcdé \n") for _ in range(rng.choice([40, 99, 100, 101, 180, 300]))) for _ in range(25)]
    texts = {i: "".join(rng.choice(parts) for _ in range(rng.randrange(5))) for i in range(120)}
    texts |= {200: None, 201: "", 202: "ab" * 300, 203: "ab" * 300, 204: texts[3], 205: "x" * 99, 206: "x" * 99, 207: "x" * 250}
    monkeypatch.setattr(substrings, "BUCKET_ROWS", 7)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substrings.deduplicate(docs).collect()}
    assert found == _plain(texts)
    assert substrings.deduplicate(docs.limit(0)).count() == 0
