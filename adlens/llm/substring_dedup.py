"""Removal of passages that repeat across or within documents.

A word is removed when some window of `length` consecutive words that covers it also starts earlier: in a
document with a smaller id, or earlier in the same document.  The first occurrence of a passage stays.

Repeats are found by difference-cover anchors.  Word positions are taken modulo a period; only positions
in the cover are anchors, about a third of them.  The cover holds a pair of residues for every
difference, so two equal windows of `length` words always hold equal anchors at equal offsets, wherever
in their documents they lie.  Anchors that occur once are dropped; those left extend to the full windows
around them, which are compared by 64-bit hashes (and by bucket, a second hash) to find each window's
first occurrence.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.blocks import PACKET, PACKET_ARROW, answered, by_bucket, ids_of, in_order, into_blocks, pack_each, text_size, unpack
from adlens.llm.words import Words, read_words

#: Periods with a perfect difference cover: each difference modulo the period occurs once.
COVERS = {3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
BUCKET_BYTES = 16_000_000  # text per bucket; a bucket gets about a million keys

_OWN = -1  # bucket of what a block keeps for its own next pass


def cover_period(length: int) -> int:
    """The longest period that leaves anchors of at least two fifths of the window."""
    return max(p for p in COVERS if p <= max(3, length * 2 // 3))


class _Block:
    """One block's words, anchors and windows; every pass derives the same ones."""

    def __init__(self, block: pa.Table, length: int, n_buckets: int) -> None:
        self.table = in_order(block)
        self.block = block["block"][0].as_py()
        self.words: Words = read_words(self.table["text"])
        self.length, self.n_buckets, self.period = length, n_buckets, cover_period(length)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word positions of the anchors, the distinct anchor keys, and the key of each anchor."""
        hashes, fits = self.words.windows(self.length - self.period + 1)
        at = np.flatnonzero(fits & np.isin(self.words.place % self.period, COVERS[self.period]))
        return at, *np.unique(hashes[at], return_inverse=True)

    def split(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) % np.uint64(self.n_buckets)).astype(np.int64)

    def candidates(self, answers: pa.Table) -> np.ndarray:
        """Starts of the windows that hold an anchor which occurs again somewhere."""
        at, keys, key_of = self.anchors()
        repeated = np.bincount(key_of, minlength=len(keys)) > 1
        told = {b: np.frombuffer(a, np.bool_) for b, a in zip(answers["bucket"].to_pylist(), answers["answers"].to_pylist(), strict=True)}
        for bucket, part in by_bucket(self.split(keys)):
            repeated[part] |= told[bucket]
        n = len(self.words.hashes)
        marks = np.zeros(n + 1, np.int64)
        marks[at[repeated[key_of]] + 1] = 1
        marks = np.cumsum(marks)
        _, fits = self.words.windows(self.length)
        starts = np.flatnonzero(fits)
        return starts[marks[starts + self.period] > marks[starts]]

    def windows(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct windows in order of appearance: key, bucket and first start; and each start's window."""
        hashes, _ = self.words.windows(self.length)
        other, _ = self.words.windows(self.length, base=0x94D049BB133111EB)
        keys, first, of = np.unique(hashes[starts], return_index=True, return_inverse=True)
        order = np.argsort(first)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        first = starts[first[order]]
        return keys[order], self.split(other[first]), first, rank[of]


def _cut(text: bytes, starts: np.ndarray, kept: np.ndarray) -> bytes:
    """A text without some of its words and the white space after them."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], kept, [False])).astype(np.int8)))
    starts = np.append(starts, len(text))
    return text[: starts[0]] + b"".join(text[starts[a] : starts[b]] for a, b in edges.reshape(-1, 2))


def remove_repeats(documents: DataFrame, length: int = 20, doc_id: str = "doc_id", text: str = "text", keep_layout: bool = False, carry: list[str] = ()) -> DataFrame:
    """Documents without the words of repeated passages.

    Returns one row per input row: id, text, n_words, n_removed and the columns named in `carry`.  The text is
    the words kept, joined by one space; with `keep_layout`, they keep the white space that follows them.
    A NULL or empty text has no words and gives an empty text.  Rows that repeat an id are one document
    after another, in the order of their texts; a NULL id comes after all others.  Other columns are ignored.
    """
    size = text_size(documents, text)
    n_buckets = max(1, -(-size // BUCKET_BYTES))
    names = [f"carried_{i}" for i in range(len(carry))]
    blocks = into_blocks(documents, size, doc_id, text, *(F.col(c).alias(name) for c, name in zip(carry, names, strict=True)))

    def ask_anchors(block: pa.Table) -> pa.Table:
        own = _Block(block, length, n_buckets)
        keys = own.anchors()[1]
        rows = [(bucket, own.block, keys[part].astype(np.uint32).tobytes(), b"") for bucket, part in by_bucket(own.split(keys))]
        return pa.table([list(x) for x in zip(*rows, strict=True)] or [[]] * 4, schema=PACKET_ARROW)

    def repeated(bucket: pa.Table) -> list[bytes]:
        keys, lengths = unpack(bucket["keys"], np.uint32)
        _, of, count = np.unique(keys, return_inverse=True, return_counts=True)
        return pack_each(count[of] > 1, lengths)

    def ask_windows(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Block(block, length, n_buckets)
        starts = own.candidates(answers)
        keys, buckets, first, _ = own.windows(starts)
        owners = ids_of(own.table)[own.words.text_of[first]]
        held = np.zeros(len(own.words.hashes), np.bool_)
        held[starts] = True
        rows = [(_OWN - own.block, own.block, np.packbits(held).tobytes(), b"")]
        for bucket, part in by_bucket(buckets):
            ids = owners[part]
            runs = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            extra = np.stack([ids[runs], np.diff(np.append(runs, len(ids)))]).astype(np.int64)
            rows.append((bucket, own.block, keys[part].tobytes(), extra.tobytes()))
        return pa.table([list(x) for x in zip(*rows, strict=True)], schema=PACKET_ARROW)

    def seen_before(bucket: pa.Table) -> list[bytes]:
        if bucket["bucket"][0].as_py() < 0:
            return bucket["keys"].to_pylist()
        keys, lengths = unpack(bucket["keys"], np.uint64)
        runs = [np.frombuffer(x.as_buffer(), np.int64).reshape(2, -1) for x in bucket["extra"]]
        owners = np.concatenate([np.repeat(ids, counts) for ids, counts in runs])
        order = np.lexsort((owners, keys))
        again = np.zeros(len(keys), np.bool_)
        again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
        return pack_each(again, lengths)

    def keep(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Block(block, length, n_buckets)
        n = len(own.words.hashes)
        told = dict(zip(answers["bucket"].to_pylist(), answers["answers"].to_pylist(), strict=True))
        starts = np.flatnonzero(np.unpackbits(np.frombuffer(told[_OWN - own.block], np.uint8), count=n))
        keys, buckets, first, of = own.windows(starts)
        before = np.zeros(len(keys), np.bool_)
        for bucket, part in by_bucket(buckets):
            before[part] = np.frombuffer(told[bucket], np.bool_)
        again = starts[before[of] | (first[of] != starts)]
        marks = np.zeros(n + 1, np.int64)
        np.add.at(marks, again, 1)
        np.add.at(marks, again + length, -1)
        kept = np.cumsum(marks)[:n] == 0
        texts, bounds = [], own.words.bounds
        removed = np.diff(np.append(0, np.cumsum(~kept))[bounds])
        for i, value in enumerate(own.table["text"]):
            whole, part = (value.as_py() or "").encode(), slice(bounds[i], bounds[i + 1])
            if keep_layout:
                whole = _cut(whole, own.words.starts[part] - own.words.offsets[i], kept[part]) if removed[i] else whole
            else:
                whole = b" ".join(compress(whole.split(), kept[part].tolist()))
            texts.append(whole.decode())
        columns = {"id": own.table["id"], "text": pa.array(texts, pa.string()), "n_words": own.words.counts, "n_removed": removed}
        return pa.table(columns | {name: own.table[name] for name in names})

    anchors = answered(blocks.groupBy("block").applyInArrow(ask_anchors, PACKET), repeated)
    windows = answered(blocks.groupBy("block").cogroup(anchors.groupBy("block")).applyInArrow(ask_windows, PACKET), seen_before)
    schema = ", ".join(["id long, text string, n_words long, n_removed long", *(f"{name} {blocks.schema[name].dataType.simpleString()}" for name in names)])
    kept = blocks.groupBy("block").cogroup(windows.groupBy("block")).applyInArrow(keep, schema)
    return kept.select(F.col("id").alias(doc_id), F.col("text").alias(text), "n_words", "n_removed", *(F.col(name).alias(c) for c, name in zip(carry, names, strict=True)))
