"""Boilerplate lines and dated block lists against plain Python; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from lengthball.llm import lines, urls


def brute_cut(rows, min_sites):
    sites, first = {}, {}
    for i, site, text in rows:
        for pos, line in enumerate((text or "").split("\n")):
            if line.strip() and i is not None:
                sites.setdefault(line.strip(), set()).add(site)
                first[line.strip()] = min(first.get(line.strip(), (i, pos)), (i, pos))
    out = {}
    for i, _, text in rows:
        if i is not None and text is not None:
            kept = [x for pos, x in enumerate(text.split("\n"))
                    if not x.strip() or len(sites[x.strip()]) < min_sites or first[x.strip()] == (i, pos)]
            out[i] = "\n".join(kept)
        else:
            out[i] = text
    return out


def test_lines_on_many_sites_go_except_the_first(spark):
    rng = random.Random(3)
    common = [f"line on {n} sites" for n in (3, 8, 9, 10, 11, 12, 30)]
    rows = []
    for i in range(400):
        own = [f"own text {i}", "", " padded "] + [c for c, n in zip(common, (3, 8, 9, 10, 11, 12, 30)) if i % 40 < n]
        rng.shuffle(own)
        rows.append((i, f"site{i % 40}", "\n".join(own)))
    rows += [(900, None, "line on 30 sites"), (901, "site1", None), (902, "site1", ""), (None, "site2", "line on 30 sites")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, line string")
    got = lines.remove_boilerplate(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.text for r in got} == brute_cut(rows, lines.MIN_SITES)
    assert {r.doc_id: r.lines_removed for r in got}[900] == 1
    assert lines.remove_boilerplate(docs.where("doc_id > 999")).count() == 0


def test_long_lines_go_from_a_few_sites_on(spark):
    notice = "Permission is granted to copy this text on {} sites."
    rows = [(i, f"site{i}", "\n".join([f"own text {i}", "Read more"] + [notice.format(n) for n in (4, 5, 7) if i < n])) for i in range(7)]
    got = lines.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    for r in got:
        left = [notice.format(n) for n in (4, 5, 7) if r.doc_id < n and (n == 4 or r.doc_id == 0)]
        assert r.text.split("\n") == [f"own text {r.doc_id}", "Read more", *left]


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    entries = [("spam", "Bad.example", True, day(10)), ("spam", "bad.example", False, day(20)), ("spam", "bad.example", True, day(30)),
               ("adult", "deep.bad.example", True, day(15)), ("spam", None, True, day(1)), ("spam", "late.example", True, None),
               ("spam", "both.example", True, day(5)), ("spam", "both.example", False, day(5))]
    pages = [(1, "http://bad.example/a", day(9)), (2, "http://bad.example/a", day(10)), (3, "https://u:p@WWW.bad.example.:8080/x", day(19)),
             (4, "http://bad.example", day(20)), (5, "http://deep.bad.example?q", day(40)), (6, "http://notbad.example/", day(40)),
             (7, None, day(40)), (8, "not a url", day(40)), (9, "http://bad.example/", None), (9, "http://bad.example/", None),
             (10, "http://late.example", day(99)), (11, "http://both.example", day(6))]
    captures = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, fetched_at timestamp, domain string")
    listed = spark.createDataFrame(entries, "list_name string, domain string, listed boolean, changed_at timestamp")
    got = urls.filter_captures(captures, listed).collect()
    assert len(got) == len(pages)
    assert {r.page_id: r.lists for r in got if r.blocked} == {
        2: ["spam"], 3: ["spam"], 5: ["adult", "spam"], 11: ["spam"]}
    assert not any(r.blocked for r in urls.filter_captures(captures, listed.where("false")).collect())
    assert urls.filter_captures(captures.where("false"), listed).count() == 0
