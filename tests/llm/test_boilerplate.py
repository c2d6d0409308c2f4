"""Lines shared by the pages of a site, against plain counting."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from ledgerwatch.llm import boilerplate


@pytest.mark.parametrize("limit", [0, 1 << 24])
def test_matches_plain_counting(spark, monkeypatch, limit):
    monkeypatch.setattr(boilerplate, "BROADCAST_BYTES", limit)
    pick = random.Random(6)
    menu = [f"menu {k}" for k in range(8)]
    pages = []
    for k in range(300):
        lines = pick.choices(menu, k=pick.randint(0, 4)) + [f"own {k} {j}" for j in range(pick.randint(0, 3))]
        pages.append((k, pick.choice(["a.example", "b.example", "b.example", "c.example"]) if k > 3 else "small.example", lines))
    rows = [(k, f"https://User@{h.upper()}:80/{k}?x", "<script>var x='<p>';</script><!-- <p>no</p> -->" + "".join(f"<p class='x'> <b>{line}</b></p>" for line in lines))
            for k, h, lines in pages]
    rows += [(300, None, None), (301, "not a url", "a\nb")]
    total, having = Counter(h for _, h, _ in pages), defaultdict(Counter)
    for _, h, lines in pages:
        having[h].update(set(lines))
    got = {r.page_id: r for r in boilerplate.remove_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    for k, h, lines in pages:
        kept = [x for x in lines if having[h][x] < 2 or having[h][x] <= 0.3 * total[h]]
        assert (got[k].host, got[k].n_lines, got[k].n_dropped, got[k].text) == (h, len(lines), len(lines) - len(kept), "\n".join(kept))
    assert (got[300].n_lines, got[300].text, got[301].host, got[301].text) == (0, "", "", "a\nb")


def test_small_sites(spark):
    rows = [(1, "http://two.example/1", "menu\none"), (2, "http://two.example/2", "menu\ntwo"), (3, "http://one.example/", "menu\nown"),
            (4, "http://repeated.example/", "menu\nown"), (4, "http://repeated.example/", "menu\nown"),
            (None, "http://unnamed.example/1", "menu\none"), (None, "http://unnamed.example/2", "menu\ntwo")]
    got = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.host, r.text) for r in got) == [
        ("one.example", "menu\nown"), ("repeated.example", "menu\nown"), ("repeated.example", "menu\nown"),
        ("two.example", "one"), ("two.example", "two"), ("unnamed.example", "one"), ("unnamed.example", "two")]


def test_repeated_rows_are_one_page(spark):
    pages = [(k, "http://a.example/", "menu\nown" if k < 2 else f"own {k}") for k in range(8)]
    got = boilerplate.remove_boilerplate(spark.createDataFrame(pages + pages[:1] * 9, "page_id long, url string, html string")).collect()
    assert all(r.n_dropped == 0 for r in got) and len(got) == 17


def test_bare_less_than_signs_are_text(spark):
    html = "<!DOCTYPE html><p>if x < 5 or y <6</p>\n<p>second</p><p>a <b\nclass='x'>third</b> <?php?>one</p><p>i<n</p><p>fourth</p><p><i>fifth</i> <</p>"
    row = boilerplate.remove_boilerplate(spark.createDataFrame([(1, "http://a.example/", html)], "page_id long, url string, html string")).first()
    assert row.text.split("\n") == ["if x < 5 or y <6", "second", "a third one", "i", "fourth", "fifth <"]


def test_empty_table(spark):
    assert boilerplate.remove_boilerplate(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
