"""Passages, leaks, languages, quality and the archive. All texts are made up for these tests."""

import base64
import hashlib
import re
import timeit

import numpy as np
import pytest

from alphapanel.llm import language, passages, quality, warc


def _sentence(rng, count, stem=""):
    return " ".join(stem + "".join(rng.choice(list("abcdefghijklmnop"), 5)) for _ in range(count))


def test_repeated_passages_go_and_clean_text_stays(spark):
    rng = np.random.default_rng(2)
    shared, paragraph = _sentence(rng, 55), _sentence(rng, 90)
    edited = paragraph.split()
    edited[40] = "changed"
    texts = {i: _sentence(rng, 80) for i in range(6)}
    texts |= {10: f"{_sentence(rng, 20)} {shared} {_sentence(rng, 30)}", 11: f"{_sentence(rng, 33)} {shared} {_sentence(rng, 9)}",
              12: f"{_sentence(rng, 40)}\n{paragraph}", 13: f"{' '.join(edited)}\n{_sentence(rng, 45)}", 14: None, 15: "", 16: "é " * 3}
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in passages.repeated_spans(docs).collect()}
    assert set(found) == {11, 13}
    assert found[11].kept_in == [10] and found[13].kept_in == [12]
    cut = {r.doc_id: r.text for r in passages.remove_repeats(docs).collect()}
    assert all(cut[i] == t for i, t in texts.items() if i not in (11, 13))
    assert len(cut[13].split()) == 45 and cut[11].split() == texts[11].replace(shared, "").split()
    assert passages.repeated_spans(docs.limit(0)).count() == 0


def test_repeated_short_lines_go(spark):
    rng = np.random.default_rng(9)
    lines = [_sentence(rng, n) for n in (9, 12, 8, 11, 5, 10)]
    edited = [*lines[:2], lines[2].rsplit(" ", 1)[0] + " changed", *lines[3:]]
    own = [_sentence(rng, n) for n in (7, 4, 40)]
    texts = {1: "\n".join(lines), 2: "\n".join([own[0], *edited, own[1]]), 3: f"{own[2]}\n{lines[4]}", 4: lines[0]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    cut = {r.doc_id: r.text.split() for r in passages.remove_repeats(docs).collect()}
    assert cut == {1: texts[1].split(), 2: " ".join([own[0], edited[2], own[1]]).split(), 3: own[2].split(), 4: []}


def test_band_count_reaches_the_recall():
    bands = passages.bands_for(0.8)
    assert 1 - (1 - 0.8 ** passages.BAND_ROWS) ** bands >= passages.RECALL


def test_languages_and_spans(spark):
    rng = np.random.default_rng(4)
    north, south = ["thorn", "skald", "fjord", "wind"], ["amore", "sole", "vita", "luce"]
    some = lambda words, n: " ".join(rng.choice(words, n))
    train = [(some(north, 40), "no") for _ in range(9)] + [(some(south, 40), "it") for _ in range(9)] + [
        ("слово дело", "ru"), (None, "it"), ("ohne", None)]
    model = language.fit_languages(spark.createDataFrame(train, "text string, lang string"))
    mixed = f"{some(north, 30)}. {some(south, 12)}"
    docs = spark.createDataFrame([(1, some(north, 9)), (2, mixed), (3, None), (4, "12 !"), (5, "дело"), (6, "")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in language.label_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["no", "no", "und", "und", "ru", "und"]
    assert [s.lang for s in found[2].spans] == ["no", "it"] and 0.5 < found[2].score < 1
    second = found[2].spans[1]
    assert mixed[second.start:second.start + second.length] == mixed.split(". ")[1]
    assert language.fit_languages(spark.createDataFrame([], "text string, lang string")).languages == []


def test_quality_on_unseen_texts(spark):
    rng = np.random.default_rng(5)
    text = lambda good: _sentence(rng, 60) + "." if good else " ".join(w + "##" for w in _sentence(rng, 60).split())
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(240)]
    model = quality.fit_quality(spark.createDataFrame([*rows, (999, "x", None)], "doc_id long, text string, quality int"))
    unseen = spark.createDataFrame([(i, text(i % 2 > 0)) for i in range(40)] + [(50, None), (51, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in quality.score_quality(unseen, model).collect()}
    assert all(found[i].predicted == i % 2 for i in range(40))
    assert found[50].score == found[51].score and 0 <= found[50].score <= 1


def test_archive_gives_pages_back(spark):
    rows = [(1, "http://a/é b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "solo"),
            (None, "u", "none"), (7, "u", "twice"), (7, "u", "twice")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    archive = warc.write_archive(pages)
    assert archive.payloads.count() == 5
    found = warc.read_archive(archive).collect()
    assert sorted((r.page_id or 0, bytes(r.payload)) for r in found) == sorted((r[0] or 0, (r[2] or "").encode()) for r in rows)
    for r in found:
        assert r.payload_digest == base64.b32encode(hashlib.sha1(bytes(r.payload)).digest()).decode()
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in found if r.page_id != 7}
    assert kinds == {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None),
                     None: ("response", None)}
    assert sorted(r.record_type for r in found if r.page_id == 7) == ["response", "revisit"]
    assert {r.url for r in found if r.page_id == 1} == {"http://a/é%20b%0D%0AX:%20y"}
    small = warc.read_archive(warc.write_archive(pages, min_dedup_bytes=5)).where("payload_bytes < 5").collect()
    assert {r.record_type for r in small} == {"response"}
    damaged = warc.Archive(archive.headers, archive.payloads.selectExpr("digest", "concat(payload, cast('!' as binary)) payload"))
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(damaged).collect()


def test_number_signs_are_no_language(spark):
    letters = {"de": "der die und ein nicht", "en": "the and of not with"}
    known = [(i, f"{letters[k]} " * 9, k) for i in range(20) for k in letters]
    model = language.fit_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "½ ² ⅷ"), (2, "½ the and"), (3, "12 _")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.label_languages(docs, model).collect()} == {1: "und", 2: "en", 3: "und"}


def test_words_are_split_without_testing_letters_one_by_one():
    """Made-up text; naming every number sign in the pattern took over ten times as long as the plain pattern."""
    split = lambda text: language.WORD.findall(language.blank_number_signs(text))
    assert split("x² 1½a ⅷ über_Maß 𐄇b 一二") == ["x", "a", "über", "Maß", "b", "一二"]
    long = "größe and some words, " * 20_000

    def seconds(find):
        return min(timeit.repeat(lambda: find(long), number=1, repeat=5))

    assert seconds(split) < 6 * seconds(re.compile(r"[^\W\d_]+").findall)


def test_quality_learns_from_a_bounded_number_of_labels(spark):
    labels = spark.range(40_000).selectExpr("id AS doc_id", "IF(id % 10 = 0, 0, 1) AS quality")
    chosen = {r.quality: r["count"] for r in quality.choose_labels(labels, 8_000).groupBy("quality").count().collect()}
    assert chosen[0] == 4_000 and 3_700 < chosen[1] < 4_300
    few = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (None, 1), (3, None)], "doc_id long, quality int")
    assert {tuple(r) for r in quality.choose_labels(few).collect()} == {(1, 0), (2, 1)}
    assert quality.choose_labels(few.limit(0)).count() == 0


def test_long_words_end_a_repeated_passage(spark):
    rng = np.random.default_rng(12)
    shared, long = _sentence(rng, 45), "x" * 300
    texts = [f"{_sentence(rng, 20)} {long} {shared} {_sentence(rng, 20)}", f"{_sentence(rng, 9)} {long} {shared} {_sentence(rng, 30)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert passages.remove_repeats(docs).where("doc_id = 1").first().text.split() == texts[1].replace(shared, "").split()
