"""Corpus operators on small rows that the tests make up, against brute-force versions."""

from __future__ import annotations

import random
import re
import textwrap
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adlens.llm import blocks, decontamination, jaccard_join, license_scan, lm_scores, quality_rules, substring_dedup, toxicity, trees
from adlens.operators.components import connected
from adlens.llm.words import read_words

COLUMNS = "doc_id long, text string, bucket string, id int"  # bucket and id clash with names the operators use


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts(seed: int = 1) -> list[tuple]:
    """Made-up texts: copies, near copies, shared passages, repeats inside a text, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "ß.", "Don't", " x"]
    fresh = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage = fresh(26)
    texts = [None, "", " \t\n", "one", "one", "ONE", "two words", "a b c d", "x " * 90, "y" * 30_000]
    base = fresh(150)
    for i in range(12):
        near = list(base)
        for _ in range(i % 4):
            near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    for _ in range(14):
        words = fresh(rng.randrange(1, 120))
        at = rng.randrange(len(words))
        texts.append("\n".join([" ".join(words[:at]), "  ".join(passage), " ".join(words[at:])]))
    texts += [" ".join(fresh(4000))] + [" ".join(fresh(30)) for _ in range(5)]
    rng.shuffle(texts)
    return [(3 * i, text, "b", 7) for i, text in enumerate(texts)]


@pytest.fixture(params=["one block", "many blocks"])
def small_blocks(request, monkeypatch):
    """Run once as small inputs do, and once with tiny blocks and buckets, as large inputs do."""
    if request.param == "many blocks":
        monkeypatch.setattr(blocks, "BLOCK_BYTES", 4_000)
        for module in (substring_dedup, jaccard_join, lm_scores):
            monkeypatch.setattr(module, "BUCKET_BYTES", 9_000)
        monkeypatch.setattr(jaccard_join, "PART_BYTES", 3_000)


def test_repeated_passages_equal_brute_force(spark, small_blocks):
    rows = make_texts()
    seen, expected = set(), {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        covered = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            covered.update(range(at, at + 20) if window in seen else ())
            seen.add(window)
        expected[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in covered), len(words), len(covered))
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, COLUMNS), 20).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found} == expected
    assert len(found) == len(rows)
    laid_out = substring_dedup.remove_repeats(spark.createDataFrame(rows, COLUMNS), 20, keep_layout=True, carry=["bucket"]).collect()
    assert {r.doc_id: " ".join(words_of(r.text)) for r in laid_out} == {k: v[0] for k, v in expected.items()}
    texts = {r[0]: r[1] for r in rows}
    assert all(r.text == (texts[r.doc_id] or "") for r in laid_out if not r.n_removed) and {r.bucket for r in laid_out} == {"b"}


def brute_groups(rows: list[tuple]) -> dict:
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_near_copies_equal_brute_force(spark, small_blocks, seed):
    rows = make_texts(seed)
    found = jaccard_join.near_copies(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows)


def test_link_sets_equals_all_pairs():
    rng = np.random.default_rng(3)
    for _ in range(30):
        sets, sizes = [], []
        for _ in range(25):
            base = np.arange(40) if rng.random() < 0.5 else np.arange(20, 70)
            sets.append(np.sort(rng.choice(base, rng.integers(28, 40), replace=False)).astype(np.uint64))
            sizes.append(len(sets[-1]) + int(rng.integers(0, 3)))
        ids, sizes = np.arange(25), np.array(sizes)
        group = ids.copy()
        for a in ids:
            for b in ids[:a]:
                both = len(np.intersect1d(sets[a], sets[b]))
                if 100 * both >= 80 * (sizes[a] + sizes[b] - both):
                    group[group == max(group[a], group[b])] = min(group[a], group[b])
        assert jaccard_join.link_sets(ids, sizes, sets, 80).tolist() == group.tolist()


def test_unlinked_sets_with_common_shingles_are_joined_quickly():
    rng = np.random.default_rng(5)
    sets = [np.unique(np.append([i, i + 1], 10_000 + rng.choice(5000, 100, replace=False))).astype(np.uint64) for i in range(3000)]
    start = time.monotonic()
    assert jaccard_join.link_sets(np.arange(3000), np.array([len(x) for x in sets]), sets, 80).tolist() == list(range(3000))
    assert time.monotonic() - start < 30  # comparing all pairs takes minutes


def test_connected_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7), (103, 101)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}


def test_empty_tables_and_missing_ids(spark):
    empty = spark.createDataFrame([], COLUMNS)
    for operator in (substring_dedup.remove_repeats, jaccard_join.near_copies):
        assert operator(empty).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c", "b", 1), (4, "a b c", "b", 1), (4, "a b c", "b", 1)], COLUMNS)
    assert sorted((str(r.doc_id), str(r.component_id)) for r in jaccard_join.near_copies(unnamed).collect()) == [("4", "4"), ("4", "4"), ("None", "None")]
    assert substring_dedup.remove_repeats(unnamed).count() == 3


def test_benchmark_items_are_found_despite_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards brew potions in the old tower by the sea."
    edited = item.replace("lazy", "lazzy").replace("seven", "sevn").upper()
    rows = [(1, f"Intro. {item} End."), (2, f"Something else first; {edited}"), (3, "The quick brown fox sleeps."), (4, None), (5, ""), (6, item.replace(" ", "\n*")), (7, "é" * 5000 + item)]
    documents = spark.createDataFrame([(i, t, "b", 1) for i, t in rows], COLUMNS)
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, ""), (6, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(documents, benchmark).collect()}
    assert {k: (v.item_id, v.edits) for k, v in found.items()} == {1: (9, 0), 2: (9, 2), 6: (9, 0), 7: (9, 0)}
    assert dict(rows)[1][found[1].start : found[1].end] == item[:-1]
    assert decontamination.find_passages(documents, benchmark.limit(0)).count() == 0
    assert decontamination.find_passages(documents.limit(0), benchmark).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = [(1, "No table."), (2, "photograph"), (3, "Σοφός"), (4, "?!"), (None, "seven"), (5, "photograph")]
    rows = [(1, "It is notable."), (2, "No-table rule; a PHOTOGRAPH, photograph"), (3, "photographs of seventy"), (4, "ΣΟΦΌΣ"), (5, "no"), (6, "table"), (7, "seven"), (8, None)]
    documents, benchmark = spark.createDataFrame([(i, t, "b", 1) for i, t in rows], COLUMNS), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(documents, benchmark).collect()
    plain = lambda text: re.findall(r"[^\W_]+", (text or "").upper())
    expected = {(i, item) for i, text in rows for item, words in items for at in range(len(plain(text))) if plain(words) and plain(text)[at : at + len(plain(words))] == plain(words)}
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) == 5
    assert all(r.short and r.edits == 0 for r in found)
    assert {dict(rows)[r.doc_id][r.start : r.end] for r in found} == {"No-table", "PHOTOGRAPH", "ΣΟΦΌΣ", "seven"}


def test_benchmark_items_in_capitals_are_found(spark):
    item = "Ο σοφός άνθρωπος μαθαίνει από τους άλλους και ο λόγος τους μένει."
    documents = spark.createDataFrame([(1, f"... {item.upper()}", "b", 1), (2, item, "b", 1)], COLUMNS)
    for text in (item, item.upper()):
        found = decontamination.find_passages(documents, spark.createDataFrame([(1, text)], "item_id long, text string")).collect()
        assert {(r.doc_id, r.edits, r.short) for r in found} == {(1, 0, False), (2, 0, False)}


def test_benchmark_in_slices_gives_the_same(spark, monkeypatch):
    rng = random.Random(5)
    items = [(i, " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(1000)}" for _ in range(20))) for i in range(12)]
    documents = spark.createDataFrame([(i, f"x {text} y", "b", 1) for i, text in items], COLUMNS)
    monkeypatch.setattr(decontamination, "SLICE_CHARS", 300)
    found = decontamination.find_passages(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i, _ in items]


def test_licences_match_in_other_spellings(spark):
    rows = [
        (1, "Copyright (c) 2019 A. Person\n\n" + license_scan.LICENSES[1][1].upper().replace("SUBLICENSE", "sub-licence")),
        (2, "A text.\nreleased under the MIT Licence\nMore."), (3, "MIT"), (4, None), (5, ""), (6, "All rights reserved!"),
    ]
    found = license_scan.find_licenses(spark.createDataFrame([(i, t, "b", 1) for i, t in rows], COLUMNS), license_scan.known_licenses(spark))
    assert sorted((r.doc_id, r.license, r.line) for r in found.collect()) == [(1, "MIT", 0), (2, "MIT", 2), (6, "all-rights-reserved", 0)]


def test_whole_licences_are_found(spark):
    names = ["Apache-2.0", "Artistic-1.0-Perl", "CC0-1.0", "GFDL-1.2-only", "GFDL-1.3-only", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-1.1", "MPL-2.0"]
    folder = Path(license_scan.__file__).parent / "licenses"
    rows = [(i, (folder / f"{name}.txt").read_text(encoding="utf-8").upper(), "b", 1) for i, name in enumerate(names)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, COLUMNS), license_scan.known_licenses(spark)).where("line = 0")
    assert sorted((r.doc_id, r.license) for r in found.collect()) == list(enumerate(names))


@pytest.mark.parametrize("width", [35, 66, 80, 10**6])
def test_licences_are_found_however_their_lines_break(spark, width):
    folder = Path(license_scan.__file__).parent / "licenses"
    texts = {path.stem: path.read_text(encoding="utf-8") for path in folder.iterdir()}
    texts["Apache-2.0"] = texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 The Example Authors")
    mit = next(text for name, text in license_scan.LICENSES if name == "MIT")
    texts["MIT"] = "Copyright Example, Inc. and other contributors. All rights reserved.\n" + mit.removeprefix("MIT License\n")
    wrap = lambda text: "\n\n".join(textwrap.fill(" ".join(part.split()), width, break_long_words=False, break_on_hyphens=False) for part in re.split(r"\n\s*\n", text))
    rows = [(i, wrap(text), "b", 1) for i, text in enumerate(texts.values())]
    rows.append((99, wrap(mit + " This sentence is no part of it."), "b", 1))
    found = license_scan.find_licenses(spark.createDataFrame(rows, COLUMNS), license_scan.known_licenses(spark)).where("line = 0")
    assert sorted((r.doc_id, r.license) for r in found.collect()) == list(enumerate(texts))


def test_licences_of_empty_tables_and_general_talk_of_copyright(spark):
    known = license_scan.known_licenses(spark)
    documents = spark.createDataFrame([(1, "Copyright law protects works.\n\nAll rights reserved.", "b", 1)], COLUMNS)
    assert [(r.license, r.line) for r in license_scan.find_licenses(documents, known).collect()] == [("all-rights-reserved", 3)]
    assert license_scan.find_licenses(documents.limit(0), known).count() == 0
    assert license_scan.find_licenses(documents, known.limit(0)).count() == 0


def test_quality_counts_equal_brute_force():
    texts = [t for _, t, *_ in make_texts()] + ["a|b #c\na|b #c\n\n a\n"]
    counts, features = quality_rules.measure(pa.array(texts))
    for text, found in zip(texts, counts.tolist(), strict=True):
        words, seen, repeated = words_of(text), Counter(), set()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        for i, window in enumerate(windows):
            repeated.update(range(i, i + 8) if often[window] > 1 else ())
        for line in (text or "").split("\n"):
            seen[line] += bool(words_of(line))
        assert found == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(max(0, n - 1) for n in seen.values()), len(repeated)]
    assert np.isfinite(features).all() and features.shape == (len(texts), len(quality_rules.FEATURES))


def test_trees_learn_and_keep_constraints():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] < 0.6) & (rows[:, 1] > 0.3)).astype(float)
    model = trees.fit(rows[:3000], labels[:3000], np.array([-1, 0, 0]))
    assert ((model.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97
    path = np.column_stack([np.linspace(-1, 2, 200), np.full(200, 0.7), np.full(200, 0.5)])
    assert (np.diff(model.score(path)) <= 1e-12).all()
    assert trees.fit(rows[:0], labels[:0], np.zeros(3)).score(rows[:2]).tolist() == [0.5, 0.5]


def test_label_model_outvotes_copies_of_a_poor_voter():
    # Made-up votes: toxic texts use few of forty terms, and five voters repeat a poor one.  No label is given.
    rng = np.random.default_rng(7)
    truth = rng.random(6000) < 0.12
    good = rng.random((6000, 40)) < np.where(truth, 0.08, 0.0005)[:, None]
    poor = rng.random(6000) < np.where(truth, 0.2, 0.08)
    votes = np.column_stack([good, *[poor] * 6])
    found = toxicity.label_model(votes) > 0.5
    assert (found == truth).mean() > 0.97
    assert max(((votes.sum(axis=1) >= n) == truth).mean() for n in range(1, 9)) < 0.93  # counting takes the copies for six opinions
    assert found[good.any(axis=1)].all() and not found[poor & ~good.any(axis=1)].any()
    assert toxicity.label_model(np.zeros((3, 0), np.uint8)).tolist() == pytest.approx([toxicity.NO_VOTE] * 3)


def test_toxicity_model_finds_held_out_texts(spark):
    # Made-up insults, in a language without words of its own.
    rng = random.Random(2)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "su") for b in ("ren", "tal", "vok", "dim", "pos")]
    texts = []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(40)]
        if i % 5 == 0:
            for _ in range(3):
                words[rng.randrange(40)] = rng.choice(["grumblo", "zorkish", "zorkal", "FLEEM!"])
        texts.append((i, " ".join(words), "b", 1))
    documents = spark.createDataFrame([*texts, (900, None, "b", 1), (901, "", "b", 1)], COLUMNS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(700, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels)).collect()}
    assert len(scores) == 902 and all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(600, 902) if i != 900)
    clean = toxicity.fit_toxicity(documents, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(documents, clean).where("score >= 0.5").count() == 0


def test_likelihoods_equal_counts_and_context_helps(spark, small_blocks):
    rng = random.Random(4)
    follows = {i: [rng.randrange(30) for _ in range(2)] for i in range(30)}
    rows = []
    for i in range(260):
        at, words = rng.randrange(30), []
        for _ in range(rng.randrange(0, 60)):
            at = rng.choice(follows[at])
            words.append(f"W{at}")
        rows.append((i, " ".join(words) if words else None, "b", 1))
    rows.append((400, "never seen before", "b", 1))
    scores = {r.doc_id: r for r in lm_scores.score_documents(spark.createDataFrame(rows, COLUMNS), F.col("doc_id") % 4 != 0).collect()}
    counts = Counter(w for i, t, *_ in rows if i % 4 for w in [*words_of((t or "").lower()), "\n"])
    total = sum(counts.values())
    for i, text, *_ in rows:
        tokens = [*words_of((text or "").lower()), "\n"]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (scores[i].n_tokens, scores[i].n_known, scores[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert scores[i].base_score == pytest.approx(base)
    held = [r for r in scores.values() if not r.training]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_network_learns_from_every_block(spark):
    # The words of the later blocks don't occur in the first.
    rows = [(block, i, "a b " * 100 if block == 0 else "c d " * 100, True) for block in range(9) for i in range(30)]
    table = spark.createDataFrame(rows, "block long, id long, text string, training boolean")
    vocabulary = np.unique(read_words(pa.array(["a b c d"]), fold_case=True).hashes)
    words = read_words(pa.array(["c d c d"]), fold_case=True)
    ids = np.arange(4) + 2
    first, whole = (lm_scores.fit_network(table, n, vocabulary, ids).score(lm_scores.own_ids(words.hashes, vocabulary, ids), words.counts)[0] for n in (1, 9))
    assert whole > first + 4


def test_word_hashes_follow_words():
    texts = ["a b\ta\x0bB", None, "", "é  a b " + "z" * 3_000_000, "a"]
    words = read_words(pa.array(texts), fold_case=True)
    assert words.counts.tolist() == [4, 0, 0, 3, 1]
    spelt = [w for t in texts for w in words_of((t or "").lower())]
    places = defaultdict(set)
    for word, value in zip(spelt, words.hashes.tolist(), strict=True):
        places[word].add(value)
    assert all(len(v) == 1 for v in places.values()) and len({*map(min, places.values())}) == len(places)
