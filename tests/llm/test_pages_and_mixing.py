"""Archives, page texts, source mixing and the whole pipeline, on small rows that the tests make up."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256
from time import perf_counter

import pytest

import corpus_pipeline
from adlens.llm import mixing, page_text, warc


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é" + "x" * 200 + "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>"
    pages = [(5, "http://a/\r\nX: y", long), (2, None, long), (9, "http://c", long), (3, "u", "short"), (4, "v", "short"), (6, "w", None), (7, "w", ""), (None, "n", long), (2, "again", long), (8, "z", long + "\n")]
    table = spark.createDataFrame([(*page, 1) for page in pages], "page_id long, url string, html string, digest int")
    folder = str(tmp_path / "archives")
    warc.write_archives(table, folder, date="2026-01-01T00:00:00Z")
    records = warc.read_archives(spark, folder)
    found = sorted((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.resolve(records).collect())
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        again = html == long and page_id not in (2, None)
        expected.append((str(page_id), "revisit" if again else "response", 2 if again else None, len(payload), sha256(payload).hexdigest()))
    assert found == sorted(expected)
    assert {r.page_id: r.payload for r in records.where("page_id = 8").collect()} == {8: long + "\n"}
    warc.write_archives(table.limit(0), folder + "-none", date="2026-01-01T00:00:00Z")
    assert warc.read_archives(spark, folder + "-none").count() == 0


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        ("<html><head><title>T</title><script>var t='</p><p>no';</script></head><body><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>"
         "<article><h1>A  title</h1><p><b>First &amp; <i>bol</i>d.<br><p>Second,\n text.</p><!-- <p>no</p> --><ul><li>x<li>y</ul></article>"
         "<div class='comments'><p>A long comment, with many words, by a reader. It goes on, and on.</p></div><footer>(c) us</footer></body></html>",
         "A title First & bold. Second, text. x y"),
        ("<body><div id=menu>a b c</div><div class=content><p>Plain page, without an article element. It has text.</p><h2>More</h2></div>"
         "<form><p>Name, please. Your mail, too.</p></form><aside>Ads, here.</aside>", "Plain page, without an article element. It has text. More"),
        ("<article><p title='a>b'>1 < 2 and <unknown>3</unknown></p></p></div>tail, too.", "1 < 2 and 3 tail, too."),
        ("<main><header><h1>Head</h1></header><p>Body, text.", "Head Body, text."),
    ],
)
def test_main_text(html, text):
    assert page_text.main_text(html or "") == text


LONG = "A sentence of usual length, with a comma, stands here. " * 6


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<div class=content>", "</div>")])
def test_short_parts_stay_with_their_article(start, end):
    html = f"<body>{start}<section><h1>A title</h1></section><p>{LONG}</p><p>{LONG}</p><table><tr><td>Rye<td>12</table>{end}<section><a>Home</a></section>"
    assert page_text.main_text(html) == f"A title {LONG}{LONG}Rye 12"
    assert page_text.main_text(f"<article><header><h1>Title</h1></header><p>{LONG}</p></article>") == f"Title {LONG}".strip()


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='post with-comments'", "div class='widget'", "form id=aspnetForm"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_of_the_whole_page_are_kept(wrapper, inner):
    html = f"<body><{wrapper}><input><select><option>One</select><{inner}><p>{LONG}</p></{inner}><div class=ad><p>Buy, now.</p></div></{wrapper.split()[0]}>"
    assert page_text.main_text(html) == LONG.strip()


@pytest.mark.parametrize("part", ["<section class=social-history>{}</section>", "<p class='notice-period'>{}</p>", "<div id=share_prices>{}</div>"])
def test_subjects_of_an_article_are_no_furniture(part):
    whole = f"<article><p>{LONG}</p>{part.format(LONG)}<div class='share-buttons'>Like, now.</div><div class=comment-thread>{LONG}</div><p class=ad>Buy, now.</p></article>"
    assert page_text.main_text(whole) == f"{LONG}{LONG}".strip()


@pytest.mark.parametrize("tag", ["b", "b><i", "div", "p><x"])
def test_unclosed_tags_take_linear_time(tag):
    begin = perf_counter()
    assert page_text.main_text(f"<article><p>{LONG}" + f"<{tag}>word, " * 50_000).count("word") == 50_000
    assert perf_counter() - begin < 12  # it took minutes when every tag made paths longer


def test_pages_that_share_an_id_keep_their_payloads(spark, tmp_path):
    copied, own = "c" * 150, "o" * 170
    pages = spark.createDataFrame([(2, "u", copied), (9, "v", copied), (9, "w", own), (11, "x", own)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), date="2026-01-01T00:00:00Z")
    records = warc.resolve(warc.read_archives(spark, str(tmp_path / "a"))).collect()
    assert sorted((r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes) for r in records) == [
        (2, "u", "response", None, 150), (9, "v", "revisit", 2, 150), (9, "w", "response", None, 170), (11, "x", "revisit", 9, 170),
    ]


def test_extract_text_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, "<article><p>Hi, all.</p></article>", "old"), (2, None, None)], "page_id long, html string, text string")
    assert {tuple(r) for r in page_text.extract_text(pages).collect()} == {(1, "Hi, all."), (2, "")}


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", None, 990)], "domain string, lang string, tokens long")
    weights = {"domain": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.6, "y": 0.4}}
    found = mixing.leaf_budgets(leaves, ["domain", "lang"], weights, budget=0.2, max_epochs=2).collect()
    # Of 600 tokens each domain gets 300; leaf (a, x) holds 20 at most, so its sibling gets 280.
    assert {tuple(r.leaf): round(r.budget) for r in found} == {("a", "x"): 20, ("a", "y"): 280, ("b", "x"): 180, ("b", None): 120}
    short = mixing.leaf_budgets(leaves.where("domain = 'b' OR lang = 'x'"), ["domain", "lang"], weights, budget=0.5, max_epochs=1).collect()
    assert {tuple(r.leaf): round(r.budget) for r in short} == {("a", "x"): 10, ("b", "x"): 594, ("b", None): 396}


def test_mixture_reads_seeded_epochs(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_DOCUMENTS", 7)
    rows = [(i, "w " * (i % 9 + 1), "big" if i % 4 else "small", 1) for i in range(400)] + [(900, None, None, 1), (901, "a", None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens int")
    chosen = mixing.mix_sources(documents, ["source"], {"source": {"big": 0.5, "small": 0.5}}, budget=0.8, max_epochs=4).collect()
    available, read, copies = defaultdict(int), defaultdict(int), defaultdict(set)
    for _, text, source, _ in rows:
        available[source] += len((text or "").split())
    for row in chosen:
        read[row.source] += row.n_tokens * row.copies
        copies[row.source].add(row.copies)
    rest = 0.8 * sum(available.values()) - 4 * available[None]
    assert abs(read["big"] - rest / 2) <= 5 and abs(read["small"] - rest / 2) <= 5 and read[None] == 4
    assert copies["big"] == {1} and copies["small"] == {1, 2}
    again = mixing.mix_sources(documents, ["source"], {"source": {"big": 0.5, "small": 0.5}}, budget=0.8, max_epochs=4).collect()
    assert sorted(map(str, again)) == sorted(map(str, chosen))
    assert mixing.mix_sources(documents.limit(0), ["source"], {}).count() == 0


def test_pipeline_stages_take_effect(spark, tmp_path):
    # Made-up texts; "grumblo" stands for an insult.
    def text(seed: int, n: int = 60) -> str:
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(997)}" for _ in range(n))

    item = "alpha bravo charlie delta echo foxtrot golf hotel india juliett kilo lima"
    shared = text(500, 40)
    rows = [(i, f"{text(i)}\n{'grumblo' if i % 5 == 0 else 'fine'} {text(i + 300, 20)}") for i in range(100)]
    rows += [(200, text(1000)), (201, text(1000)), (202, f"{text(641)} {shared}"), (203, f"{shared} {text(642)}"), (204, f"{text(643)} {item}"), (205, None)]
    folder = str(tmp_path)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "src1", len(t or "")) for i, t in rows], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert set(docs.columns) == {"doc_id", "text", "lang", "source", "n_chars"}
        kept.append({r.doc_id: r.text for r in docs.collect()})
    everything = {i for i, _ in rows}
    toxic = set(range(0, 100, 5))
    assert set(kept[0]) == everything - toxic
    assert set(kept[1]) == set(kept[0]) - {201}
    assert kept[2][1] == dict(rows)[1] and shared in kept[2][202] and shared not in kept[2][203] and text(642) in kept[2][203]
    assert set(kept[3]) == set(kept[1]) - {204}
    assert corpus_pipeline.run(spark, folder).where("copies > 0").count() > 50
