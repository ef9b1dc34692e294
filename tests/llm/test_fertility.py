import random

import numpy as np

from alphapanel.llm import fertility


def _repeats(words, size=8):
    windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(size)}
    return len(covered)


def test_repeated_words_equal_brute_force():
    rng = random.Random(1)
    for length in (0, 7, 8, 9, 40, 200):
        for letters in (1, 2, 5):
            words = [rng.choice("abcde"[:letters]).encode() for _ in range(length)]
            assert fertility._repeated_words(words) == _repeats(words)


def test_base_figures():
    none = np.zeros(10, bool)
    text = "a b\nx $5\n \na b\na b\né\x1c<tag>\n"
    figures = fertility.measure(text, [1, 2], none, fertility.DEFAULT_BANDS)
    assert figures[:6] == (9, 16, 3, 2, 0, True)
    assert fertility.measure(None, [], none, fertility.DEFAULT_BANDS)[:7] == (0, 0, 0, 0, 0, True, False)


def test_verdicts(spark):
    # Invented prose and junk, made up for this test.
    rng = random.Random(2)
    common = ("the people of this town have always said that a good house should stand near water and under trees "
              "because summer days are long while winter brings snow rain wind to every street").split()
    prose = [" ".join(rng.choice(common) for _ in range(80)) for _ in range(60)]
    junk = " ".join(rng.choice(common) + rng.choice(["###", "$$$", "%%%", "&&&"]) for _ in range(80))
    rows = [(i, "en", t, "x") for i, t in enumerate(prose)] + [
        (100, "en", junk, "x"), (101, None, None, "x"), (102, "en", "", "x"), (103, "en", prose[0] + " " + prose[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, kept string")
    scored = fertility.score_fertility(docs, fertility.default_vocabulary(), columns=("doc_id", "lang"))
    found = {r.doc_id: r for r in fertility.reject_outliers(scored).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept for i in range(60))
    assert not found[100].base_failed and not found[100].kept
    assert not any(found[i].kept for i in (101, 102, 103))
    assert fertility.reject_outliers(scored.limit(0)).count() == 0
