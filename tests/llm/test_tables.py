"""The table operators on small tables with nulls, repeated rows and extra columns."""

from __future__ import annotations

import random

import pytest

from millstone.llm import decontamination, hamming_search, near_duplicates, repeated_text, toxicity, url_filter
from millstone.operators import components

DOCS = "doc_id bigint, text string, component string"


@pytest.mark.parametrize("edges_per_task", [200_000, 9])
def test_components_of_a_chain(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.id: r.component for r in components.components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_copies_share_a_component(spark):
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words), " ".join([*words[:119], "other"]), "unlike " * 3, "", None, " ".join(words)]
    rows = [(i + 1, t, "x") for i, t in enumerate(texts)] + [(1, texts[0], "x"), (None, texts[0], "x")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {
        (1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (5, 5, True), (6, 1, False), (None, None, True)
    }
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_short_items_count_as_whole_words(spark):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Who won"), (3, " "), (4, None), (5, "法国首都")], "item_id bigint, text string")
    texts = ["Quiz: what is the\nCapital of France? Paris", "who wondered", "So who won?", "请问法国首都在哪里", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [tuple(leak) for leak in r.leaks] for r in decontamination.contaminated(docs, items).collect()}
    assert found == {0: [(1, 6, 36, 0)], 1: [], 2: [(2, 3, 10, 0)], 3: [(5, 6, 18, 0)], 4: [], 5: []}


def test_long_documents_leave_room_for_other_labelled_ones(spark, monkeypatch):
    texts = {i: f"text {i}" for i in range(60)} | {i: "long " * 900_000 for i in (7, 20)}
    docs = spark.createDataFrame([*texts.items(), (1, "text 1")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in texts], "doc_id bigint, toxic int")
    kept = labels.where(~toxicity.held_out() & ~labels.doc_id.isin(7, 20)).collect()
    monkeypatch.setattr(toxicity, "fit", list)
    assert sorted(toxicity.fit_on_labels(docs, labels)) == sorted((texts[r.doc_id], r.toxic) for r in kept)


def test_repeated_passages_are_cut(spark):
    rng = random.Random(8)
    passage, one, two = ("".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (450, 300, 500))
    rows = [(1, one + passage, "x"), (2, passage + two, "x"), (3, None, "x"), (4, "short", "x"), (None, two[:399], "x")]
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in repeated_text.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (450, 1, one), 2: (450, 1, two), 3: (0, 0, ""), 4: (0, 0, "short"), None: (0, 0, two[:399])}


def test_search_equals_brute_force(spark):
    rng = random.Random(9)
    codes = {i: rng.getrandbits(63) if i % 3 else 5 for i in range(300)}
    table = spark.createDataFrame([*codes.items(), (None, 1), (999, None)], "id bigint, code bigint")
    found = hamming_search.search(table, table.where("id in (0, 1, 100)"), k=4).collect()
    expected = [
        (q, rank, i, d)
        for q in (0, 1, 100)
        for rank, (d, i) in enumerate(sorted(((codes[q] ^ c).bit_count(), i) for i, c in codes.items() if i != q)[:4], 1)
    ]
    assert sorted(map(tuple, found)) == expected


def test_search_finds_all_neighbours_of_queries_outside_the_table(spark):
    table = spark.createDataFrame([(1, 7), (2, 6), (3, -1)], "id bigint, code bigint")
    outside = spark.createDataFrame([(9, 7), (3, -1)], "id bigint, code bigint")
    found = hamming_search.search(table, outside, k=10).collect()
    assert sorted((r.query_id, r.rank, r.neighbour_id, r.distance) for r in found) == [(3, 1, 1, 61), (3, 2, 2, 62), (9, 1, 1, 0), (9, 2, 2, 1), (9, 3, 3, 61)]
    assert hamming_search.search(table.limit(0), outside).count() == 0


def test_urls_pass_without_labels(spark):
    none = spark.createDataFrame([], "url string, bad int")
    model = url_filter.fit(none)
    assert url_filter.judge(none, model).count() == 0
    assert url_filter.judge(spark.createDataFrame([("http://x.test/",)], "url string"), model).first().verdict == "allow"


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    labelled = [(f"http://good{i}.example.com/en/{i}", 0) for i in range(60)] + [(f"http://win-cash-{i}.example.com/x", 1) for i in range(60)]
    model = url_filter.fit(spark.createDataFrame(labelled, "url string, bad int"))
    urls = ["http://a.NET/x", "http://example.net/en/1", "http://b.example.com/de/?q", "http://x.org/fr/", "http://a.net", None, "no host", "http://win-cash-7.example.com/x"]
    rows = spark.createDataFrame([(u, "own") for u in urls], "url string, rule string")
    found = {r.url: (r.rule, r.verdict) for r in url_filter.judge(rows, model).collect()}
    assert [found[u] for u in urls[:4]] == [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    assert found["http://a.net"][0] is None and found[None][0] is None
    assert found[urls[-1]] == (None, "block")
