"""Raking reaches the target shares, and the draw follows its probabilities; rows are made up for the tests."""

from __future__ import annotations

import pytest

from lengthball.llm import mixing
from lengthball.sources.tables import materialize


def shares(spark, **values):
    return spark.createDataFrame(list(values.items()), "value string, target double")


def test_raked_cells_have_the_target_shares(spark):
    cells = spark.createDataFrame(
        [(s, l, t, 100 * (1 + 3 * i + 2 * j + k)) for i, s in enumerate("abc") for j, l in enumerate("xy") for k, t in enumerate("pq")],
        "source string, lang string, topic string, tokens long")
    targets = {"source": shares(spark, a=0.5, b=0.3, c=0.2), "lang": shares(spark, x=0.5, y=0.5), "topic": shares(spark, p=0.6, q=0.4)}
    rows = mixing.rake(cells, targets).collect()
    total = sum(r.tokens for r in rows)
    for name, table in targets.items():
        for value, target in table.collect():
            got = sum(r.tokens * r.raised for r in rows if r[name] == value) / total
            assert got == pytest.approx(target, rel=0.02)


def test_no_task_takes_all_cells_of_a_value(spark, monkeypatch):
    plans = []

    def planned(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label)

    monkeypatch.setattr(mixing, "materialize", planned)
    cells = spark.createDataFrame([(f"s{i}", "x", "p", 10 + i) for i in range(50)], "source string, lang string, topic string, tokens long")
    mixing.rake(cells, {"source": mixing.tempered_targets(cells, "source"), "topic": shares(spark, p=1.0)})
    assert len(plans) > 1
    assert not any("Window" in plan for plan in plans)


def test_draws_follow_probabilities(spark):
    rows = [(i, "big" if i % 10 else "small", "en", "word " * 20, i) for i in range(4000)]
    rows += [(9001, None, None, "some words", 0), (9002, "big", "en", None, 0), (9003, "big", "en", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, tokens long")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    by = {r.doc_id: r for r in got}
    assert all(0 <= r.probability <= 1 for r in got)
    assert not by[9002].sampled and by[9002].probability == 0 and by[9003].n_tokens == 0
    assert by[9001].probability > 0
    big, small = by[1].probability, by[10].probability
    assert small > big
    assert sum(r.sampled for r in got if r.source == "big") == pytest.approx(3600 * big, abs=120)
    again = {r.doc_id: r.sampled for r in mixing.mix(docs.where("doc_id < 50 or doc_id >= 0")).collect()}
    assert again == {r.doc_id: r.sampled for r in got}


def test_sampled_tokens_have_the_target_shares_of_rare_values_too(spark):
    texts = {"general": "plain words only " * 5, "legal": "copyright and some words " * 4, "technical": "server and other words " * 4}
    rows = []
    for i in range(12000):
        topic = "technical" if i % 50 == 0 else "legal" if i % 25 == 1 else "general"
        rows.append((i, "small" if i % 20 < 2 else "big", "es" if i % 7 == 0 else "en", texts[topic]))
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    got = mixing.mix(docs).collect()
    total, expected, drawn = (sum(r.n_tokens * w(r) for r in got) for w in (lambda r: 1, lambda r: r.expected, lambda r: r.copies))
    assert expected == pytest.approx(total, rel=0.001)
    assert max(r.expected for r in got) > 2
    for name in mixing.MARGINALS:
        tokens = {v: sum(r.n_tokens for r in got if r[name] == v) for v in {r[name] for r in got}}
        raised = {v: n ** mixing.TEMPERATURE for v, n in tokens.items()}
        for value, weight in raised.items():
            target = weight / sum(raised.values())
            assert sum(r.n_tokens * r.expected for r in got if r[name] == value) / expected == pytest.approx(target, rel=0.005)
            assert sum(r.n_tokens * r.copies for r in got if r[name] == value) / drawn == pytest.approx(target, rel=0.05)


def plain_raking(tokens, targets):
    """Weight of each cell after many passes over a dictionary of cells."""
    weight = dict(tokens)
    for _ in range(200):
        for at, wanted in targets:
            sums = {v: sum(w for c, w in weight.items() if c[at] == v) for v in {c[at] for c in weight}}
            weight = {c: w * wanted.get(c[at], 0) / sums[c[at]] if sums[c[at]] else 0 for c, w in weight.items()}
    return weight


def test_stated_shares_are_reached_as_by_plain_raking(spark):
    wanted = {"source": {"a": 1, "b": 1, "c": 2}, "lang": {"en": 0.7, "de": 0.3}}
    rows = [(i, "aaabbc"[i % 6], ("en", "de", "de", "fr")[i % 4 if i % 5 else 0], "plain word " * (1 + i % 7)) for i in range(600)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, lang string, text string"), targets=wanted).collect()
    assert all(not r.sampled for r in got if r.lang == "fr")
    total = sum(r.n_tokens * r.expected for r in got)
    for name, shares_ in wanted.items():
        for value, share in shares_.items():
            found = sum(r.n_tokens * r.expected for r in got if r[name] == value) / total
            assert found == pytest.approx(share / sum(shares_.values()), abs=0.005)
    tokens = {}
    for r in got:
        tokens[r.source, r.lang] = tokens.get((r.source, r.lang), 0) + r.n_tokens
    plain = plain_raking(tokens, [(0, {"a": 0.25, "b": 0.25, "c": 0.5}), (1, wanted["lang"])])
    for cell, weight in plain.items():
        assert sum(r.n_tokens * r.expected for r in got if (r.source, r.lang) == cell) / total == pytest.approx(weight, abs=0.005)
    with pytest.raises(ValueError):
        mixing.given_targets(spark, {"a": 0})


def test_topics_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "All Rights reserved, token"), (2, "nothing here"), (3, None), (4, "token legalese licenses")], "doc_id long, text string")
    got = {r.doc_id: r.topic for r in docs.select("doc_id", mixing.topic_of(docs.text).alias("topic")).collect()}
    assert got == {1: "legal", 2: "general", 3: "general", 4: "technical"}
    empty = spark.createDataFrame([], "doc_id long, source string, lang string, text string")
    assert mixing.mix(empty).count() == 0
