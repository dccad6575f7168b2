"""Clusters, lexical search and verdicts on addresses, on small rows that the tests make up, against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adlens.llm import centroid_clustering, lexical_search, url_filter
from adlens.llm.centroid_clustering import cluster_vectors
from adlens.llm.lexical_search import search_documents
from adlens.llm.url_filter import judge_urls

VECTORS = "vec_id long, embedding array<double>, cluster string, block int"  # cluster and block clash with names the operator uses


def make_vectors(count: int, dimensions: int) -> list[tuple]:
    """Made-up vectors in loose groups, with copies, repeated and missing ids, and some that can't be clustered."""
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(dimensions)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(count)]
    rows += [(count + i, rows[i][1]) for i in range(6)] + [(3, rows[3][1]), (None, rows[4][1]), (4, rows[5][1])]
    odd = [None, [], [0.5] * (dimensions - 1), [0.5] * (dimensions + 1), [None] + [0.5] * (dimensions - 1)]
    odd += [[x] + [0.5] * (dimensions - 1) for x in (math.nan, math.inf, -math.inf, 1e30)]
    return [(i, v, "c", 1) for i, v in rows] + [(1000 + i, v, "c", 1) for i, v in enumerate(odd)]


def lloyd(rows: list[tuple], dimensions: int, clusters: int, rounds: int) -> tuple[list[tuple], list[list[int]]]:
    """The same clustering with Python's integers."""
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if v and len(v) == dimensions and all(x is not None and abs(x) < 1e6 for x in v)]
    first = sorted(usable, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[0] or 0, r[1]))
    centroids = [v for _, v in first[:clusters]]

    def assign() -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for _, v in usable]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            members = [v for (_, v), (_, own) in zip(usable, found, strict=True) if own == k]
            centroids[k] = [sum(x) // len(members) for x in zip(*members, strict=True)] if members else centroids[k]
    return [(i, k, d) for (i, _), (d, k) in zip(usable, assign(), strict=True)], centroids


@pytest.mark.parametrize(("count", "clusters", "rounds"), [(90, 7, 3), (0, 40, 1)])
def test_clusters_equal_brute_force(spark, monkeypatch, count, clusters, rounds):
    monkeypatch.setattr(centroid_clustering, "BLOCK_VECTORS", 16)
    monkeypatch.setattr(centroid_clustering, "SHARD_WIDTH", 4)
    rows = make_vectors(max(count, 10), 10)[: None if count else 4]
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("vec_id")), 256)
    found = cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), 10, clusters, rounds, by_hash)
    members, centroids = lloyd(rows, 10, clusters, rounds)
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(map(tuple, found.members.collect()), key=key) == sorted(members, key=key)
    assert {r.cluster: r.centroid for r in found.centroids.collect()} == dict(enumerate(centroids))


def test_no_vectors_give_no_clusters(spark):
    found = cluster_vectors(spark.createDataFrame([(1, [0.5], "c", 1), (2, None, "c", 1)], VECTORS), 10, 5, 1, F.col("vec_id"))
    assert found.members.columns == ["vec_id", "cluster", "distance"]
    assert found.members.count() == found.centroids.count() == 0


def test_large_components_keep_exact_distances():
    import numpy as np

    a, b = np.array([[-(1 << 26), 3]]), np.array([[(1 << 26) + 1, 0]])
    assert centroid_clustering.squared_distances(a, b).tolist() == [[((1 << 27) + 1) ** 2 + 9]]
    values = np.array([0, 255, 256, 1 << 40])
    assert centroid_clustering.unpack(centroid_clustering.pack(values), 4).tolist() == values.tolist()


def make_documents() -> list[tuple]:
    """Made-up texts with copies, empty and missing texts, words joined by marks, and one very long text."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(80)] + ["É", "ß", "naïve", "x1"]
    pick = lambda n: [words[min(int(rng.expovariate(0.06)), len(words) - 1)] for _ in range(n)]
    texts = [None, "", " .,", "W1 w1-W1_w1", "é", "x" * 40_000] + [" ".join(pick(rng.randrange(1, 60))) for _ in range(150)]
    texts += texts[10:30] + [" ".join(pick(5000))]
    return [(i, text, 7) for i, text in enumerate(texts)] + [(20, "w1 w2", 7), (None, "w1 w3 É", 7)]


def brute_search(documents: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    terms = lambda text: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    counts = [(i, Counter(terms(text))) for i, text, *_ in documents]
    n, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    rows = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + (50 * c.total() * n) // length
            held = [t for t in set(terms(text)) if t in c]
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in counts) + 1))) for t in held}
            scores.append((-sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in held), i is None, i or 0))
        rows += [(item, rank, None if missing else i, -s) for rank, (s, missing, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return rows


@pytest.mark.parametrize("portions", ["one portion", "many portions"])
def test_search_equals_brute_force(spark, monkeypatch, portions):
    if portions == "many portions":
        monkeypatch.setattr(lexical_search, "ITEM_CHARS", 700)
        monkeypatch.setattr(lexical_search, "CELLS", 500)
        monkeypatch.setattr(lexical_search, "FIRST_PART", 2)
    documents = make_documents()
    items = [(i, documents[9 + 4 * i][1]) for i in range(20)] + [(50, None), (51, "nowhere"), (52, "É é w1 W1"), (3, "w5"), (None, "w7 w8")]
    found = search_documents(spark.createDataFrame(documents, "doc_id long, text string, rank int").repartition(5), spark.createDataFrame(items, "item_id long, text string"), k=9)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect()), key=key) == sorted(brute_search(documents, items, 9), key=key)


def test_search_of_empty_tables(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(none, items).count() == search_documents(some, items.limit(0)).count() == 0
    assert search_documents(some, items).columns == ["item_id", "rank", "doc_id", "score"]


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_verdicts_on_urls(spark):
    # Addresses made up for the test.
    expected = {
        "https://a.com/x": ("a.com", "/x", "com/", "allow"),
        "https://A.Example.com/en/1?q#z": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://b.www.example.com/en/2": ("b.www.example.com", "/en/2", "www.example.com/en/", "allow"),
        "http://notexample.com/en/2": ("notexample.com", "/en/2", "com/", "allow"),
        "https://casino.com": ("casino.com", "", None, "block"),
        "https://casino.com?x://y/": ("casino.com", "", None, "block"),
        "https://x.net/es/casino": ("x.net", "/es/casino", "net/es/", "block"),
        "https://news.org/Casino-night": ("news.org", "/Casino-night", None, "block"),
        "https://news.org/%63asino": ("news.org", "/%63asino", None, "block"),
        "https://casinova.org/free": ("casinova.org", "/free", None, "allow"),
        "https://free.org/free/free": ("free.org", "/free/free", None, "allow"),
        "https://free.org/bets": ("free.org", "/bets", None, "block"),
        "https://alphabets.org/freedom": ("alphabets.org", "/freedom", None, "allow"),
        "https://news.org/?q=casino#porn": ("news.org", "/", None, "allow"),
        "casino.org/free-bets": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://É.ORG/É": ("É.org", "/É", None, "allow"),
        "http://" + "a." * 100_000 + "com/": ("a." * 100_000 + "com", "/", "com/", "allow"),
    }
    pages = [(i, url, "h") for i, url in enumerate(expected)] * 2 + [(None, "http://porn.org", "h")]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, host string"), RULES).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found) == Counter(
        [(i, *e) for i, e in enumerate(expected.values())] * 2 + [(None, "porn.org", "", None, "block")]
    )
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_terms_count_once_and_lists_may_be_empty():
    words = url_filter.Vocabulary(["bad"], ["so", "so so"])
    assert words.count("bad.bad/so-so so") == (1, 2)
    assert url_filter.Vocabulary([], []).count("bad") == (0, 0)
    assert url_filter.Rules({}).find("a.b", "/") is None
