"""The text jobs against plain restatements, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from beaconflow.llm import (
    bpe,
    common,
    language,
    licenses,
    links,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    token_counts,
)
from beaconflow.llm.common import tokenizer_file
from beaconflow.session import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, score double, kept string"
SYLLABLES = {"en": "the ing and er ly tion wh ou th st", "fr": "eau que é ment oi ou les ai ê re", "de": "sch ung ein ver der ü keit zu ß ge"}


def prose(lang: str, words: int, seed: int) -> str:
    rng, parts = random.Random(seed), SYLLABLES[lang].split()
    made = ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(made))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: prose, copies, odd texts, null and repeated keys; two columns clash with results."""
    out = [(i, prose(lang, 30 + i % 50, i), lang, f"s{i % 3}", 0.5, "x") for i, lang in enumerate(["en", "fr", "de"] * 40)]
    base = prose("en", 60, 999)
    out += [(200 + k, base + f" tail{k}", "en", "s0", None, None) for k in range(4)]
    odd = [None, "", "   ", "\n\n", "12 34 !!", "a", "a", "A b", "x" * 3000, "word " * 3000, "漢字 ß 🙂 \x00 \x0b", "--" * 400]
    out += [(300 + k, t, None, None, None, None) for k, t in enumerate(odd)]
    return out + [(None, "no id here at all", "en", "s1", None, None), out[3], out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_languages_are_told_apart_on_unseen_texts(docs, spark):
    model = language.fit_languages(docs)
    unseen = [(k, prose(lang, 25, 5000 + k), lang) for k, lang in enumerate(["en", "fr", "de"] * 10)]
    found = language.identify_language(spark.createDataFrame(unseen, "i int, text string, lang string"), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 29
    odd = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(odd[300 + k].lang_pred == "und" and odd[300 + k].score == 0 for k in (0, 1, 2, 3, 4, 11))
    assert odd[305].lang_pred != "und" and all(0 <= r.score <= 1 for r in odd.values())


def test_a_text_with_many_copies_neither_crowds_out_others_nor_is_lost(spark):
    copied = [(prose("de", 20, 1), "de")] * 5000
    table = spark.createDataFrame(copied + [(prose("en", 20, k), "en") for k in range(900)], "text string, lang string")
    model = language.fit_languages(table, max_docs_per_language=100)
    assert model.languages == ("de", "en")
    assert model.score(prose("de", 40, 77))[0] == "de" and model.score(prose("en", 40, 78))[0] == "en"


def test_long_license_texts_take_time_in_proportion():
    """Each name lies inside its notice, which suppresses it, a hundred thousand times."""
    found = licenses.scan("licensed under the apache license version 2 0 and the isc license " * 20_000)
    assert found["n_base"] == 20_000 and {m["label"] for m in found["matches"]} == {"apache-2", "isc"}


def test_license_matches_inside_others_are_dropped():
    text = " ".join(random.Random(5).choices(["licensed under the mit license", "gpl", "gnu general public license version 3", "under the apache license", "cc by nc 4 0", "x"], k=300))
    kept = []
    line = f" {text} "
    for rule in licenses.rules():
        for m in rule.pattern.finditer(line) if rule.keyword in line else ():
            if not any(a <= m.start() and m.end() <= b for a, b, _ in kept):
                kept.append((*m.span(), rule.label))
    assert [m["label"] for m in licenses.scan(text)["matches"]] == [label for *_, label in sorted(kept)]


@pytest.mark.parametrize("n", [1, 2, 4, 12])
def test_codewords_differ(n):
    code = language.codewords(n)
    assert len({tuple(c) for c in code}) == n


def test_quality_separates_shouting_from_prose(spark):
    texts = [(k, prose("en", 20 + k, k), 1) for k in range(60)]
    texts += [(100 + k, prose("en", 20 + k, k).upper().replace(" ", "!! "), 0) for k in range(60)]
    table = spark.createDataFrame(texts, "doc_id bigint, text string, quality int")
    model = quality_classifier.fit_quality(quality_classifier.labelled_statistics(table.where("doc_id % 2 = 0"), table.select("doc_id", "quality")))
    held_out = quality_classifier.score_quality(table.where("doc_id % 2 = 1"), model).collect()
    assert sum(r.predicted == r.quality for r in held_out) >= 0.95 * len(held_out)
    odd = quality_classifier.score_quality(spark.createDataFrame([(None,), ("",)], "text string"), model).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1


def test_bpe_equals_the_public_encoder(docs, rows):
    import base64

    import tiktoken

    raw = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb").read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    public = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = docs.select("text").distinct()
    for r in bpe.decode(bpe.encode(texts, raw), raw).withColumn("digest", F.sha2(bpe.decimal_ids(F.col("ids")), 256)).collect():
        expected = public.encode_ordinary(r.text or "")
        assert r.ids == expected and bytes(r.decoded) == (r.text or "").encode()
        assert r.digest == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()


def test_checked_ids_are_those_of_the_encoder(docs):
    raw = open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb").read()
    both = bpe.encode_and_check(bpe.encode(docs, raw, ids="alone"), raw).collect()
    assert both and all(r.intact and r.ids == r.alone for r in both)


def test_unigram_counts_equal_a_cut_without_a_trie():
    scores = {b"a": -2.0, b"b": -2.0, b"ab": -2.5, b"aba": -3.5, b"c": -1.0, b"bc": -2.9}

    def alone(piece: bytes) -> float:
        best = [0.0] + [-math.inf] * len(piece)
        for end in range(1, len(piece) + 1):
            best[end] = max(best[s] + scores[piece[s:end]] for s in range(end) if piece[s:end] in scores)
        return best[-1]

    pieces = [bytes(random.Random(k).choices(b"abc", k=k % 9 + 1)) for k in range(200)]
    found = token_counts.count_pieces(pieces, scores)
    assert all(abs(found[p][1] - alone(p)) < 1e-9 for p in pieces)


@pytest.mark.parametrize("text, labels", [
    ("Released under the MIT License.", "mit"),
    ("Licensed under the Apache License, Version 2.0", "apache-2"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("under the GNU Lesser General Public License, version 2.1", "lgpl-2.1"),
    ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3"),
    ("licensed under the AGPL-3.0", "agpl-3"),
    ("released under the GPL", "gpl"),
    ("GPLv2 or later", "gpl-2"),
    ("The map data is ODbL.", "odbl"),
    ("under the PSF license", "python"),
    ("a BigScience Open RAIL-M license", "openrail"),
    ("Attribution-ShareAlike 4.0 International", "cc-by-sa"),
    ("under the GNU General Public License as published by the Free Software Foundation, either version 3", "gpl-3"),
    ("an attribution to the creative team", ""),
    ("He committed to the apache helicopter", ""),
    (None, ""), ("", ""),
])
def test_license_labels(text, labels):
    assert licenses.scan(text)["labels"] == labels


def phrases(parsed) -> list[str]:
    """Every text that a parsed pattern matches, with one digit for any."""
    out = [""]
    for kind, of in parsed:
        match str(kind):
            case "LITERAL":
                some = [chr(of)]
            case "IN":
                some = ["2"] if str(of[0][0]) == "CATEGORY" else [chr(x if str(k) == "LITERAL" else x[0]) for k, x in of]
            case "SUBPATTERN":
                some = phrases(of[-1])
            case "BRANCH":
                some = [p for each in of[1] for p in phrases(each)]
            case "MAX_REPEAT":
                some = [""] * (of[0] == 0) + phrases(of[2])
            case _:
                some = [""]
        out = [a + b for a in out for b in some]
    return out


def test_every_license_rule_passes_its_keyword():
    for rule in licenses.rules():
        pattern = rule.pattern.pattern
        if "released|distributed" in pattern:  # its names are also rules of their own
            continue
        for phrase in phrases(re._parser.parse(pattern)):
            assert rule.pattern.search(f" {phrase} "), (pattern, phrase)
            assert rule.keyword in phrase, (rule.label, rule.keyword, phrase)
            assert licenses.scan(phrase)["labels"], phrase


def test_license_positions_count_words():
    found = licenses.scan("one-two UNDER the MIT license x " * 3)
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (21, 3, 2, 16)


def test_quality_measures_equal_a_restatement(docs):
    for r in quality_rules.measure(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_repeats_below_the_base_rule_are_judged_by_their_group(spark):
    clean = [(k, "en", "clean", 100, 500, 0, 0, 0) for k in range(400)] + [(900, "en", "clean", 100, 500, 0, 0, 15)]
    songs = [(1000 + k, "en", "songs", 100, 500, 0, 0, 10 + k % 9) for k in range(400)]
    schema = "doc_id int, lang string, source string, " + ", ".join(f"{m} bigint" for m in quality_rules.MEASURES)
    measured = spark.createDataFrame(clean + songs, schema)
    found = {r.doc_id: r for r in quality_rules.judge(measured, quality_rules.fit_limits(measured)).collect()}
    assert not any(r.base_failed for r in found.values())
    assert [i for i, r in found.items() if not r.kept] == [900]


def test_mixing_meets_its_targets(spark):
    rng = random.Random(4)
    sizes = [(k, rng.choice(["a", "b", "c", None]), int(rng.paretovariate(1.2) * 20)) for k in range(3000)] + [(9000, "a", 0), (9001, "zero", 0)]
    table = spark.createDataFrame(sizes, "doc_id bigint, source string, size bigint")
    targets = {r.source: r for r in mixing.source_targets(table).collect()}
    total = sum(s for *_, s in sizes)
    assert sum(r.target for r in targets.values()) == pytest.approx(1.5 * total)
    assert targets["zero"].target == 0 and all(r.target <= 2 * r.source_size + 1e-6 for r in targets.values())
    taken = Counter()
    for r in mixing.choose_copies(table, mixing.source_targets(table)).collect():
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"] * r.rows
    assert all(abs(taken[s] - r.target) <= 0.02 * r.source_size + 20 for s, r in targets.items())


def test_documents_keep_their_own_chances_on_every_level(spark):
    table = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), (50 + F.col("id") % 90).alias("size"), F.lit(1).cast("bigint").alias("rows"),
        F.when(F.col("id") % 2 == 0, 0.9).otherwise(0.2).alias("chance"))
    rounded = mixing.round_level(table, 1).groupBy(F.col("doc_id") % 2).agg(F.avg("chance")).collect()
    assert dict(map(tuple, rounded)) == {0: pytest.approx(0.9, abs=0.02), 1: pytest.approx(0.2, abs=0.02)}


def test_mixing_leaves_columns_with_its_own_names_alone(spark):
    docs = spark.createDataFrame([(k, "a b c", "s", k, f"t{k}") for k in range(8)], "doc_id int, text string, source string, mix_copies int, mix_copy string")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == 12 and all((r.mix_copies, r.mix_copy) == (r.doc_id, f"t{r.doc_id}") for r in mixed)


def test_an_id_may_have_a_text_and_none(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, None), (1, ""), (2, text + " more"), (3, "something else")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.n_shingles) == [(1, 1), (2, 1), (3, 3)]


def test_tables_that_grow_with_the_corpus_are_never_broadcast(spark, docs, monkeypatch):
    plans = []

    def noted(df, label, keep=False):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, label, keep)

    monkeypatch.setattr(common, "FEW", 0)
    monkeypatch.setattr(links, "materialize", noted)
    monkeypatch.setattr(near_duplicates, "materialize", noted)
    noted(near_duplicates.near_duplicates(docs.limit(300)), "found")
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_large_groups_of_near_copies_are_one_component(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 150)
    words = [f"w{k}" for k in range(300)]
    near = [(k, " ".join([*words[:k % 290], f"own{k}", *words[k % 290 + 1:]])) for k in range(400)]
    other = [(1000 + k, " ".join(f"v{k}-{j}" for j in range(50))) for k in range(100)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(near + other, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {**{i: 0 for i, _ in near}, **{i: i for i, _ in other}}


@pytest.mark.parametrize("reach, step, components", [(400, 1, 1), (1, 1, 1), (150, 200, 2), (0, 1, 400)])
def test_links_in_large_groups_connect_what_all_pairs_do(spark, monkeypatch, reach, step, components):
    """Numbers are linked up to a distance of ``reach``; the later half of them lies ``step`` further on."""
    monkeypatch.setattr(links, "BLOCK", 60)
    places = [k + (step if k >= 200 else 1) for k in range(400)]

    def linker(rows):
        place = rows["place"].to_numpy()
        return np.arange(len(place)), lambda i, others: abs(place[others] - place[i]) <= reach

    table = spark.createDataFrame(list(enumerate(places)), "id bigint, place bigint")
    edges = links.connecting(table.selectExpr("*", "7L as group", "400L as n"), table, linker)
    found = {r.id: r.component for r in links.components(edges).collect()}
    expected = {k: 0 if components == 1 or k < 200 else 200 for k in range(400)} if components < 400 else {k: k for k in range(400)}
    assert {k: found.get(k, k) for k in range(400)} == expected


def test_near_duplicates_equal_all_pairs(docs, rows):
    texts = {i: t for i, t, *_ in rows if i is not None}
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().translate(near_duplicates.LOWER).split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    smallest = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = near_duplicates.near_duplicates(docs, size=3, percent=85).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.component_id, r.n_shingles) == (smallest[r.doc_id], len(sets[r.doc_id]))
