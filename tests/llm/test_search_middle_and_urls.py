"""Ranked search, fill-in-the-middle and url filters against plain restatements, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from beaconflow.llm import fill_in_middle, ranked_search, url_templates

ODD = [None, "", "   ", "\n\n", "!!! --", "ÄB äb x1 X1", "a<P>b c d", "word " * 9000, "x" * 70000, "tail space \t ", "é" * 40000 + " é"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    words = [f"w{k}" for k in range(60)]
    weights = [1 / (k + 1) for k in range(60)]
    out = [(k, " ".join(rng.choices(words, weights, k=rng.randint(1, 80))), "x") for k in range(400)]
    out += [(500 + k, text, None) for k, text in enumerate(ODD)]
    return out + [(900, out[3][1], "x"), (901, out[3][1], "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """One more column is named like a result."""
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string").repartition(5)


def expected_ranks(rows: list[tuple], queries: dict[int, str], k: int) -> set[tuple]:
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "")
    found = lambda t: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    docs = [(i, Counter(found(t))) for i, t, *_ in rows if found(t)]
    total, df = sum(sum(c.values()) for _, c in docs), Counter(t for _, c in docs for t in c)
    out = set()
    for item, text in queries.items():
        scores = []
        for i, counts in docs:
            m = 10 + 90 * sum(counts.values()) * len(docs) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                                for t in set(found(text)) if t in counts), i))
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)}
    return out


@pytest.mark.parametrize("k", [1, 3, 10])
def test_search_equals_scores_of_all_documents(spark, docs, rows, k, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 7)  # several blocks of queries
    rng = random.Random(2)
    queries = {i: " ".join(f"W{rng.randrange(70)}" for _ in range(rng.randint(1, 30))) for i in range(20)}
    queries |= {50: None, 51: "", 52: "äb", 53: "w0 w0 W0", 54: "nowhere"}
    items = spark.createDataFrame([*queries.items(), (0, queries[0])], "item_id bigint, text string")
    found = ranked_search.ranked_search(docs, items, k).collect()
    assert len(found) == len({(r.item_id, r["rank"]) for r in found})
    assert {tuple(r) for r in found} == expected_ranks(rows, queries, k)


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "w0")], "item_id bigint, text string")
    assert ranked_search.ranked_search(docs.limit(0), items).count() == 0
    assert ranked_search.ranked_search(docs, items.limit(0)).count() == 0


def fill(doc_id: int, text: str) -> tuple[str, str]:
    """Form and output of a text, by the rule as a reader would write it down."""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return "plain", text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(docs, rows):
    texts = {i: t or "" for i, t, _ in rows}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    found = fill_in_middle.digests(fill_in_middle.output_pieces(docs)).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "spm", "psm"}
    for r in found:
        form, output = fill(r.doc_id, texts[r.doc_id])
        assert (r.form, r.output_sha256, r.restored_sha256) == (form, sha(output), sha(texts[r.doc_id]))
        if form == "plain":
            assert r.prefix_chars is None and r.middle_chars is None
        else:
            assert len(re.search("(?s)<P>(.*?)(<S>|<M>)", output)[1]) == r.prefix_chars
            assert len(output.split("<M>")[1]) == r.middle_chars
    whole = fill_in_middle.transform(docs).collect()
    assert sorted((r.doc_id, r.form, r.text) for r in whole) == sorted((i, *fill(i, t)) for i, t in texts.items())


def test_middles_of_odd_tables(spark, docs):
    assert fill_in_middle.digests(fill_in_middle.output_pieces(docs.limit(0))).count() == 0
    twice = spark.createDataFrame([(None, "a b c"), (7, "a b"), (7, "a b")], "doc_id bigint, text string")
    assert fill_in_middle.digests(fill_in_middle.output_pieces(twice)).count() == 3


def test_longest_rule_decides(spark):
    expected = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "https://M.Example.COM/en/1?q=/": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://x.www.example.com/en/a#b": ("x.www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "ftp://net/fr/://x": ("net", "/fr/://x", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://É.org?x": ("É.org", "", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine", 1) for u in [*expected, *expected]], "url string, host string, site int")
    found = url_templates.judge_urls(pages).collect()
    assert len(found) == 2 * len(expected) and all(r.site == 1 for r in found)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == expected[r.url]


def test_templates_carry_rules_to_urls_that_slip_past(spark):
    known = [f"http://a.net/{lang}/{k}" for k in range(40) for lang in ("es", "fr")]
    slipped = {"http://a.net:80/es/7": "block", "http://A.NET./FR/7": "block", "http://a.net/en/7": "allow", "http://a.net/": "allow", "http://b.net/en/7": "allow"}
    pages = spark.createDataFrame([(u,) for u in [*known, *slipped]], "url string")
    found = {r.url: r for r in url_templates.judge_urls(pages).where("rule is null").collect()}
    assert {u: r.verdict for u, r in found.items()} == slipped
    assert found["http://a.net:80/es/7"].template == "/es/0"


def test_purity_follows_the_branches_that_differ(spark):
    urls = [("s", ["good", "0"], False)] * 50 + [("s", ["bad", "0"], True)] * 50 + [("s", ["bad", "0", "more"], None)] * 5
    urls += [("s", [f"rare{k}"], None) for k in range(30)] + [("t", ["x"], None)]
    table = spark.createDataFrame(urls, "site string, steps array<string>, rejected boolean")
    usual, purity = url_templates.fit_templates(table, share=0.02)
    found = {(r.site, "/".join(r.template)): r.purity for r in purity.collect()}
    assert set(found) == {("s", "good/0"), ("s", "bad/0"), ("s", "bad/0/more"), ("s", "*"), ("t", "*")}
    assert found["s", "bad/0"] > 0.9 > 0.1 > found["s", "good/0"]
    assert found["s", "*"] < 0.5 and found["t", "*"] == pytest.approx(0.1)


def test_urls_of_an_empty_table(spark):
    assert url_templates.judge_urls(spark.createDataFrame([], "url string")).count() == 0


def test_url_filter_runs_without_python(spark):
    plan = url_templates.judge_urls(spark.createDataFrame([("http://a.net/es/1",)], "url string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan
