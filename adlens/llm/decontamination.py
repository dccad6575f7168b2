"""Benchmark passages inside training documents, found despite small edits.

Texts are compared as their letters and digits in lower case, so spacing, case and punctuation don't count.
A passage of m characters that occurs with at most k edits still shares m - q + 1 - k * q of its q-grams
with the place where it occurs, all on nearly the same diagonal (place in the document less place in the
passage).  So the shared q-grams of a document are counted in overlapping diagonal bands; bands that reach
the bound are verified by an alignment inside the band.

An item too short for that, such as a one-word answer, is looked up as a sequence of whole words without edits.
Its matches are marked, as a short item may well occur by chance.

Documents are scanned once, without a shuffle.  Benchmarks are read in slices of a fixed size, each sent to
all tasks, so a benchmark collection of any size is searched in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import slices

SLICE_CHARS = 4_000_000  # benchmark text that is sent to the tasks at once

_BASE = 0x9E3779B1
_FILTER_BITS = 22
_ONE_EDIT = np.int64(1 << 32)
_WORD_BEGINS = np.uint32(1 << 21)  # above all code points
_FOUND = "doc_id long, item_id long, start long, end long, edits long, short boolean"
_FOUND_ARROW = pa.schema([*((name, pa.int64()) for name in ("doc_id", "item_id", "start", "end", "edits")), ("short", pa.bool_())])


@cache
def _counts_as_text() -> np.ndarray:
    """Whether each code point is a letter or digit."""
    return np.array([chr(c).isalnum() for c in range(0x110000)])


def lower(texts: pa.Array) -> pa.Array:
    """Texts in lower case, character by character, with one form of the Greek sigma; NULL becomes empty."""
    return pc.replace_substring(pc.utf8_lower(pc.fill_null(texts, "")), "ς", "σ")


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the letters and digits of a lower-case text, and where they stand in it."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    places = np.flatnonzero(_counts_as_text()[codes])
    return codes[places], places


def word_begins(places: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Whether a word begins at each letter; one more value, true, stands for the end."""
    begins = np.ones(len(places) + 1, bool)
    begins[1:-1] = (np.diff(places) > 1) | (np.diff(text_of) > 0)
    return begins


def matches(held: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in `hashes` and in the sorted `held` of all equal values."""
    first, last = (np.searchsorted(held, hashes, side=side) for side in ("left", "right"))
    count = last - first
    return np.repeat(np.arange(len(hashes)), count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)


def grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 32-bit hash of the q characters from each place on, built from doubled spans."""
    spans, span, base = codes, 1, _BASE
    result, done = None, 0
    while True:
        if q & span:
            if result is None:
                result = spans
            else:
                n = max(0, len(codes) - done - span + 1)
                result = result[:n] * np.uint32(base) + spans[done : done + n]
            done += span
        if done == q:
            result = result[: max(0, len(codes) - q + 1)]
            return (result ^ (result >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        spans = spans[: len(spans) - span] * np.uint32(base) + spans[span:]
        base, span = base * base & 0xFFFFFFFF, span * 2


class Passages:
    """The q-grams of some benchmark items, given by their letters and ready to be looked up."""

    def __init__(self, texts: list[tuple[int, np.ndarray]], q: int, edit_rate: float) -> None:
        self.q, self.ids, self.codes = q, [i for i, _ in texts], [codes for _, codes in texts]
        self.sizes = np.array([len(codes) for codes in self.codes], np.int64)
        # No more edits than leave one q-gram for certain.
        self.edits = np.minimum(self.sizes * edit_rate, (self.sizes - q) / q).astype(np.int64)
        self.bound = self.sizes - q + 1 - self.edits * q
        found = [grams(codes, q) for codes in self.codes]
        hashes = np.concatenate(found) if found else np.zeros(0, np.uint32)
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(found)), [len(x) for x in found])[order]
        self.place = np.concatenate([np.arange(len(x)) for x in found])[order] if found else hashes.astype(np.int64)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[hashes >> np.uint32(32 - _FILTER_BITS)] = True

    def hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every shared q-gram: its place in the text, its item and its place in the item."""
        hashes = grams(codes, self.q)
        at = np.flatnonzero(self.maybe[hashes >> np.uint32(32 - _FILTER_BITS)])
        which, entry = matches(self.hashes, hashes[at])
        return at[which], self.item[entry], self.place[entry]

    def find(self, codes: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Text, item, first and last place, and edits of each occurrence; `text_of` says which text holds each place."""
        at, item, place = self.hits(codes)
        width = self.edits[item] + 1
        band = (at - place) // width
        # A band spans two widths and starts at each multiple of one, so each narrow run of diagonals lies inside a band.
        keys = np.stack([np.tile(text_of[at], 2), np.tile(item, 2), np.append(band, band - 1)])
        order = np.lexsort(keys)
        keys = keys[:, order]
        edges = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))) if len(order) else order
        counts = np.diff(np.append(edges, len(order)))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, band in keys[:, edges[counts >= self.bound[keys[1, edges]]]].T.tolist():
            low, high = np.searchsorted(text_of, [text, text + 1])
            if best.get((text, item), (1,))[0] and (found := self.align(item, codes[low:high], band * (int(self.edits[item]) + 1) - int(low))):
                best[text, item] = min(found, best.get((text, item), found))
        for (text, item), (edits, first, last) in best.items():
            low = int(np.searchsorted(text_of, text))
            yield text, self.ids[item], low + first, low + last, edits

    def align(self, item: int, text: np.ndarray, diagonal: int) -> tuple[int, int, int] | None:
        """Edits, first and last place of the best occurrence within a band from `diagonal` on, if it keeps the budget."""
        codes, budget = self.codes[item], int(self.edits[item])
        width, rows = 2 * (budget + 1), len(codes)
        window = np.zeros(rows + width, np.uint32)  # 0 matches nothing
        first, last = max(0, diagonal), min(len(text), diagonal + rows + width)
        window[first - diagonal : last - diagonal] = text[first:last]
        differs = (np.lib.stride_tricks.sliding_window_view(window, width)[:rows] != codes[:, None]) * _ONE_EDIT
        steps = np.arange(width) * _ONE_EDIT
        # A cell is the edits so far and, in its low bits, where the occurrence starts.
        cells = np.arange(width, dtype=np.int64)
        for row in differs:
            above = np.append(cells[1:], np.int64(1 << 60)) + _ONE_EDIT
            cells = np.minimum.accumulate(np.minimum(cells + row, above) - steps) + steps
        end = int(cells.argmin())
        edits, start = divmod(int(cells[end]), int(_ONE_EDIT))
        if edits > budget:
            return None
        return edits, max(0, diagonal + start), min(len(text), diagonal + rows + end) - 1


class Phrases:
    """Short benchmark items, looked up as whole words."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]]) -> None:
        """`items` hold an id, the letters and their places."""
        self.ids = [item for item, _, _ in items]
        by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, (_, codes, places) in enumerate(items):
            by_size.setdefault(len(codes), []).append((item, self._marked(codes, word_begins(places, np.zeros_like(places)))))
        self.tables = []
        for size, held in by_size.items():
            codes = np.stack([marked for _, marked in held])
            hashes = np.array([grams(row, size)[0] for row in codes])
            order = np.argsort(hashes, kind="stable")
            self.tables.append((size, hashes[order], codes[order], np.array([item for item, _ in held])[order]))

    @staticmethod
    def _marked(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Code points that also tell where words begin, so that only the same words are equal."""
        return codes | begins[:-1] * _WORD_BEGINS

    def find(self, codes: np.ndarray, places: np.ndarray, text_of: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, first and last place of the first occurrence in each text."""
        begins = word_begins(places, text_of)
        marked = self._marked(codes, begins)
        for size, hashes, phrases, items in self.tables:
            if len(codes) < size:
                continue
            at = np.flatnonzero(begins[: len(codes) - size + 1] & begins[size:])
            at = at[text_of[at] == text_of[at + size - 1]]
            which, entry = matches(hashes, grams(marked, size)[at])
            at = at[which]
            same = (np.lib.stride_tricks.sliding_window_view(marked, size)[at] == phrases[entry]).all(axis=1)
            at, item = at[same], items[entry[same]]
            _, first = np.unique(np.stack([text_of[at], item]), axis=1, return_index=True)
            yield from zip(text_of[at[first]].tolist(), [self.ids[i] for i in item[first]], at[first].tolist(), (at[first] + size - 1).tolist(), strict=True)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, q: int = 12, edit_rate: float = 0.05, min_chars: int = 24, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Benchmark items that occur in documents with at most `edit_rate` edits per character.

    Returns one row for each document and item found: doc_id, item_id, start and end (characters of the
    document's text), edits and short, for the occurrence with the fewest edits.  Items with fewer than
    `min_chars` letters and digits may occur by chance: they are found only as the same whole words, and
    `short` is true for them.  NULL texts and those without letters or digits hold and match nothing.
    Repeated rows each give their own result.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    enough = max(q, min_chars)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_slices = -(-size // SLICE_CHARS) or 1
    texts = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))

    def search(part: int) -> DataFrame:
        held = [tuple(row) for row in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_slices)) == part).toLocalIterator()]
        sent = spark.sparkContext.broadcast(held)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = [(item, *letters(text)) for (item, _), text in zip(sent.value, lower(pa.array([t for _, t in sent.value], pa.string())).to_pylist(), strict=True)]
            passages = Passages([(item, codes) for item, codes, _ in known if len(codes) >= enough], q, edit_rate)
            phrases = Phrases([row for row in known if 0 < len(row[1]) < enough])
            for batch in batches:
                for rows in slices(batch):
                    folded = lower(rows["text"])
                    codes, places = letters("".join(folded.to_pylist()))
                    begins = np.append(0, np.cumsum(pc.utf8_length(folded).to_numpy(zero_copy_only=False)))
                    text_of = np.searchsorted(begins, places, side="right") - 1
                    occurrences = [(*found, False) for found in passages.find(codes, text_of)]
                    occurrences += [(*found, 0, True) for found in phrases.find(codes, places, text_of)]
                    found = [(rows["id"][i].as_py(), item, int(places[a] - begins[i]), int(places[b] - begins[i]) + 1, edits, short) for i, item, a, b, edits, short in occurrences]
                    yield pa.record_batch([list(x) for x in zip(*found, strict=True)] or [[]] * 6, schema=_FOUND_ARROW)

        return texts.mapInArrow(scan, _FOUND)

    found = search(0)
    for part in range(1, n_slices):
        found = found.unionByName(search(part))
    return found.withColumnRenamed("doc_id", doc_id)
