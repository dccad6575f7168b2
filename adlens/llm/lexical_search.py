"""The best documents for each item of a query set, by the terms they share: an exact dual-tree search.

A document's score for an item sums, over the item's terms, the term's weight times a measure of its frequency
in the document that saturates and is damped by the document's length (the BM25 form, in integers).

Documents are read once.  Of each, only the terms that some item has are stored, with how often they occur.  Tasks then
search these small vectors.  Documents form one tree and items another; a node holds the largest value of each
coordinate below it.  The value that two nodes reach together bounds every score between them, so a pair whose bound
is below the weakest k-th score among its items is dropped with all that lies beneath.  Nothing is missed.

A search of one part in sixteen comes first.  Its k-th scores are lower bounds for the whole corpus, so that
each task of the full search starts with bounds that drop most documents, and returns few candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens import session
from adlens.llm.words import slices, split_words, text_bytes

ITEM_CHARS = 200_000  # text of the items that are searched for together
CELLS = 6_000_000  # documents of a tree times terms
FIRST_PART = 16
FANOUT = 8

#: Bytes as terms see them: digits, letters (A-Z in lower case) and all non-ASCII bytes; the rest are spaces.
_AS_TERMS = np.full(256, 0x20, np.uint8)
for _byte in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _AS_TERMS[_byte] = _byte
_AS_TERMS[0x41:0x5B] = np.arange(0x61, 0x7B)

_NO_ID = np.iinfo(np.int64).max
_VECTORS = "ids array<long>, lengths array<long>, places array<int>, terms array<int>, counts array<int>, documents long, words long, holders array<long>"
_VECTOR_TYPES = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.list_(pa.int64())]
_FOUND = "query int, doc_id long, score long"


def terms_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of some texts, and the text that each stands in."""
    data, offsets = text_bytes(texts)
    words = split_words(_AS_TERMS[data], offsets)
    return words.hashes, words.text_of


def vectors_of(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Documents as counts of the terms in `vocabulary` (sorted hashes), many in a row; the last row of a task has its totals."""
    n_terms = len(vocabulary)

    def row(*values: object) -> pa.RecordBatch:
        return pa.record_batch([pa.array([x], t) for x, t in zip(values, _VECTOR_TYPES, strict=True)], names=["ids", "lengths", "places", "terms", "counts", "documents", "words", "holders"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_documents, n_words, holders = 0, 0, np.zeros(n_terms, np.int64)
        for batch in batches:
            for rows in slices(batch):
                hashes, text_of = terms_of(rows["text"])
                lengths = np.bincount(text_of, minlength=len(rows))
                n_documents, n_words = n_documents + int((lengths > 0).sum()), n_words + len(hashes)
                place = np.minimum(np.searchsorted(vocabulary, hashes), n_terms - 1)
                known = vocabulary[place] == hashes
                pairs, counts = np.unique(text_of[known] * n_terms + place[known], return_counts=True)
                texts, terms = np.divmod(pairs, n_terms)
                holders += np.bincount(terms, minlength=n_terms)
                used, places = np.unique(texts, return_inverse=True)
                if len(used):
                    yield row(rows["id"].take(pa.array(used)).to_pylist(), lengths[used], places.astype(np.int32), terms.astype(np.int32), counts.astype(np.int32), None, None, None)
        yield row(None, None, None, None, None, n_documents, n_words, holders)

    return documents.mapInArrow(run, _VECTORS)


@dataclass
class Node:
    """Items first to last (exclusive) and the terms that any of them has: their coordinate maxima, as a term counts once."""

    first: int
    last: int
    terms: np.ndarray
    below: list[Node] = field(default_factory=list)


def item_tree(terms: list[np.ndarray]) -> Node:
    """A tree over items in the given order."""
    level = [Node(i, i + 1, own) for i, own in enumerate(terms)]
    while len(level) > 1:
        groups = [level[i : i + FANOUT] for i in range(0, len(level), FANOUT)]
        level = [Node(g[0].first, g[-1].last, np.unique(np.concatenate([n.terms for n in g])), g) for g in groups]
    return level[0]


class Best:
    """The k best documents of each item so far: scores in falling order, equal ones by id."""

    def __init__(self, k: int, least: np.ndarray) -> None:
        self.k, self.least = k, least.copy()  # the score that a document must reach
        self.ids = [np.zeros(0, np.int64)] * len(least)
        self.scores = [np.zeros(0, np.int64)] * len(least)

    def offer(self, item: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids[item], ids), np.append(self.scores[item], scores)
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids[item], self.scores[item] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[item] = max(self.least[item], scores[order[-1]])


class DocumentTree:
    """Values of documents (rows) by term, similar ones side by side, and their maxima by groups of FANOUT, level by level."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        order = np.lexsort((values.sum(axis=1), values.argmax(axis=1))) if values.size else np.arange(len(ids))
        self.ids, self.levels = ids[order], [values[order]]
        while len(self.levels[-1]) > FANOUT:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT), axis=0))

    def search(self, items: Node, best: Best) -> None:
        self._visit(items, len(self.levels) - 1, np.arange(len(self.levels[-1])), best)

    def _visit(self, items: Node, level: int, nodes: np.ndarray, best: Best) -> None:
        """Compare an item node with document nodes of one level, and go on below the pairs that can still matter."""
        while True:
            bounds = self.levels[level][np.ix_(nodes, items.terms)].sum(axis=1)
            reach = bounds >= best.least[items.first : items.last].min()
            nodes = nodes[reach]
            if not len(nodes):
                return
            if items.below:
                for node in items.below:
                    self._visit(node, level, nodes, best)
                return
            if not level:
                best.offer(items.first, self.ids[nodes], bounds[reach])
                return
            level -= 1
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(self.levels[level])]


def _merged(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, lengths, places, terms and counts of about `limit` documents at a time."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch[x] for x in ("ids", "lengths", "places", "terms", "counts")), strict=True):
            ids, *numbers = (x.values for x in row)
            held.append((ids.fill_null(_NO_ID).to_numpy(zero_copy_only=False), *(x.to_numpy() for x in numbers)))
            size += len(ids)
            if size >= limit:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    begins = np.cumsum([0, *(len(x[0]) for x in held)])
    ids, lengths, places, terms, counts = zip(*held, strict=True)
    return tuple(np.concatenate(x) for x in (ids, lengths, [p + b for p, b in zip(places, begins, strict=False)], terms, counts))


def candidates(vectors: DataFrame, items: Node, weights: np.ndarray, n_documents: int, n_words: int, k: int, least: np.ndarray) -> DataFrame:
    """The best documents that each task finds for each item, with a score of `least` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, limit = Best(k, least), max(FANOUT, CELLS // len(weights))
        for ids, lengths, places, terms, counts in _merged(batches, limit):
            damping = 20 * (50 + 50 * lengths * n_documents // n_words)
            for low in range(0, len(ids), limit):
                own = (places >= low) & (places < low + limit)
                at, term, count = places[own], terms[own], counts[own].astype(np.int64)
                values = np.zeros((min(limit, len(ids) - low), len(weights)), np.int64)
                values[at - low, term] = weights[term] * (1_000_000_000 * count // (1000 * count + damping[at]))
                DocumentTree(ids[low : low + limit], values).search(items, best)
        for item, (found, scores) in enumerate(zip(best.ids, best.scores, strict=True)):
            yield pa.record_batch([pa.array(np.full(len(found), item, np.int32)), pa.array(found, mask=found == _NO_ID), pa.array(scores)], names=["query", "doc_id", "score"])

    return vectors.mapInArrow(run, _FOUND)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(documents: DataFrame, items: list[tuple], k: int, folder: str) -> DataFrame:
    """Ranked documents for some items, given as (id, text): query (the item's place), rank, doc_id and score."""
    spark = documents.sparkSession
    hashes, text_of = terms_of(pa.array([text for _, text in items], pa.string()))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return spark.createDataFrame([], "query int, doc_id long, score long, rank int")
    vectors_of(documents, vocabulary).write.parquet(folder)
    stored = spark.read.parquet(folder)
    totals, vectors = stored.where("documents IS NOT NULL"), stored.where("ids IS NOT NULL").select("ids", "lengths", "places", "terms", "counts")
    n_documents, n_words = (x or 0 for x in totals.agg(F.sum("documents"), F.sum("words")).first())
    holders = np.zeros(len(vocabulary), np.int64)
    for place, count in totals.select(F.posexplode("holders")).groupBy("pos").agg(F.sum("col")).toLocalIterator():
        holders[place] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in holders], np.int64)

    # Items that share their most frequent terms stand side by side; so a node over them has few terms.
    own = [np.unique(np.searchsorted(vocabulary, hashes[text_of == i])) for i in range(len(items))]
    order = sorted(range(len(items)), key=lambda i: sorted(zip(-holders[own[i]], own[i], strict=True)))
    tree = item_tree([own[i] for i in order])

    first = vectors.where(F.pmod(F.xxhash64("ids", "lengths"), F.lit(FIRST_PART)) == 0)
    least = np.ones(len(items), np.int64)
    for item, score in _ranked(candidates(first, tree, weights, n_documents, n_words, k, least), k).where(F.col("rank") == k).select("query", "score").toLocalIterator():
        least[item] = score
    found = _ranked(candidates(vectors, tree, weights, n_documents, n_words, k, least), k)
    places = F.array(*[F.lit(i) for i in order])
    return found.withColumn("query", F.get(places, F.col("query")))


def search_documents(
    documents: DataFrame, items: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The `k` documents with the highest scores above 0 for each item: item_id, rank (from 1), doc_id and score.

    Equal scores rank by id, a NULL id last.  Terms are runs of ASCII letters and digits and non-ASCII characters;
    A-Z count as a-z.  NULL and empty texts have none, so such documents are never found and such items find
    nothing.  Repeated documents each take a rank, and repeated items each get their own ranks.  Items are
    searched for in portions of ITEM_CHARS of text, so a query set of any size fits the tasks' memory.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    queries = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    portions = max(1, -(-(queries.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS))
    folder, result = session.scratch_dir(spark, "lexical_search"), None
    for portion in range(portions):
        held = [tuple(x) for x in queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(portions)) == portion).toLocalIterator()]
        names = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(held)], f"query int, {item_id} {items.schema[item_id].dataType.simpleString()}")
        found = _search(texts, held, k, f"{folder}/{portion}").join(F.broadcast(names), "query")
        found = found.select(item_id, "rank", F.col("doc_id").alias(doc_id), "score")
        result = found if result is None else result.unionByName(found)
    return result
