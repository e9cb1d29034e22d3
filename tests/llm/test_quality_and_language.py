"""Quality measures against counting by hand, adaptive cutoffs, and language prediction on held-out text."""

from __future__ import annotations

import os
import random
import re

import numpy as np

from lengthball.llm import language, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_measure(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    inside = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(3)}
    symbols = sum((text or "").count(c) for c in "#*$%&|<>") if words else 0
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_measures_match_counting():
    rng = random.Random(1)
    texts = [None, "", " \n ", "a", "a a a", "a a a a", "é x   日本 #|<>\n\n#|<>", "x\ry\x0bz\x0c"]
    texts += ["".join(rng.choice("ab# \n\té") for _ in range(rng.randrange(150))) for _ in range(200)]
    for text in texts:
        assert quality.measure_text(text)[:5] == brute_measure(text), text


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_cutoffs_follow_their_group(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 80), "en", "plain") for i in range(100)]
    rows += [(100 + i, prose(rng, 40) + " " + "cell | " * 10 + prose(rng, 40), "en", "tables") for i in range(100)]
    rows += [(300, prose(rng, 40) + " " + "cell | " * 1 + "$$$ ### %%% &&& *** " * 8 + prose(rng, 40), "en", "plain"), (301, prose(rng, 49), "en", "plain"),
             (302, None, None, None), (303, "one two three four " * 30, "en", "rare"), (304, prose(rng, 80), "en", "rare")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, source string, max_symbols_per_word double")
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in range(200)) and got[304].kept
    assert not got[300].kept and not got[300].base_failed
    assert got[301].base_failed and got[302].base_failed and got[303].base_failed
    assert quality.judge(docs.where("doc_id > 999")).count() == 0


def test_clean_documents_are_kept_and_junk_is_not(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = quality.judge(spark.read.parquet(f"{folder}/documents.parquet")).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = [r for r in judged.collect() if not r.base_failed]
    assert np.mean([r.kept for r in rows if r.quality == 1]) > 0.99
    assert np.mean([r.kept for r in rows if r.quality == 0]) < 0.1


def test_held_out_documents_get_their_language(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "12 $ \n", "en"), (-3, "", None), (-4, "a", "zz")], "doc_id long, text string, lang string")
    table = docs.select("doc_id", "text", "lang").union(odd)
    got = {r.doc_id: r for r in language.identify(table).collect()}
    held = [(got[r.doc_id].lang_pred == r.lang) for r in docs.collect() if got[r.doc_id].held_out]
    assert len(held) > 100 and np.mean(held) > 0.97
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (-1, -2, -3)) and got[-4].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = table.where("doc_id > 99999999")
    assert language.identify(empty).count() == 0


def test_long_texts_are_bundled_in_parts(monkeypatch):
    text = prose(random.Random(7), 400)
    whole = language.text_vectors([text, None, "b"])
    monkeypatch.setattr(language, "GROUP_CHARS", 100)
    monkeypatch.setattr(language, "RUN_BLOCK", 7)
    assert np.allclose(language.text_vectors([text, None, "b"]), whole, atol=1e-5)
    assert np.isclose(np.linalg.norm(whole[0]), 1, atol=1e-5) and not whole[1].any()
