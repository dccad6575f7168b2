"""Similarity join of word-shingle sets: which documents are near copies, directly or through others.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.  The join has
four steps, all exact for 58-bit shingle hashes:

1. Every block of documents asks how common each of its shingles is.  A document can only link to another
   set if enough of its shingles occur elsewhere; most documents end here, as groups of their own.
2. Shingles are ordered globally, rare ones first.  Linked sets share a shingle among the first
   n - ceil(threshold * n) + 1 of both, so sets joined through such prefix shingles form clusters that no
   link leaves.  Documents with equal sets are one class and travel as one set.
3. Each cluster's ordered sets form a prefix tree.  Each set walks the tree towards the sets with which it
   shares a prefix shingle: sets with a common beginning share the overlap counted so far, and a subtree is
   left as soon as the shingles that remain cannot reach the overlap needed.  Sets already known to be
   connected are not compared again, so a group of thousands of near copies costs about as many
   comparisons as it has members.
4. A cluster too large for one task is dealt into parts that are joined pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.blocks import PACKET, PACKET_ARROW, answered, by_bucket, in_order, into_blocks, pack_each, text_size, unpack
from adlens.operators.components import connected
from adlens.llm.words import Words, mix, read_words

BUCKET_BYTES = 12_000_000  # text per bucket of the shingle counts
PART_BYTES = 12_000_000  # shingle sets that one task joins
_HASH_BITS = 58

_SETS = "id long, n_shingles long, class long, shingles binary"
_SETS_ARROW = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.int64()), ("shingles", pa.binary())])
_LINKS = "class long, root long"
_LINKS_ARROW = pa.schema([("class", pa.int64()), ("root", pa.int64())])


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text end to end, and where each text's begin.

    A text with fewer than `width` words has its whole word sequence as its one shingle.
    """
    hashes, fits = words.windows(width)
    for count in range(1, width):
        short = words.bounds[:-1][words.counts == count]
        hashes[short] = mix(words.windows(count)[0][short] + np.uint64(count))
        fits[short] = True
    at = np.flatnonzero(fits)
    bounds = np.searchsorted(at, words.bounds)
    sets = [np.unique(hashes[at[a:b]]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate(sets) if sets else hashes[:0], np.cumsum([0, *map(len, sets)])


def needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest shingles a set shares with any set it links to."""
    return -(-size * percent // 100)


class _Shingles:
    """One block's shingle sets and their distinct keys; every pass derives the same ones."""

    def __init__(self, block: pa.Table, width: int, n_buckets: int) -> None:
        table = in_order(block)
        self.block, self.ids = block["block"][0].as_py(), table["id"]
        self.hashes, self.bounds = shingle_sets(read_words(table["text"], fold_case=True), width)
        self.keys, self.key_of, self.count = np.unique(self.hashes, return_inverse=True, return_counts=True)
        self.buckets = ((self.keys >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)


class _Holders:
    """Which sets hold each shingle among their first ones; linked sets share such a shingle."""

    def __init__(self, paths: list[np.ndarray], firsts: np.ndarray) -> None:
        self.firsts = [path[: max(0, n)] for path, n in zip(paths, firsts.tolist(), strict=True)]
        shingles = np.concatenate(self.firsts)
        order = np.argsort(shingles, kind="stable")
        self.sets = np.repeat(np.arange(len(paths)), [len(x) for x in self.firsts])[order]
        self.begins = np.searchsorted(shingles[order], np.arange(int(shingles.max(initial=-1)) + 2))
        self.open = np.diff(self.begins) > 1

    def later(self, i: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sets after set i that share first shingles with it and aren't in its group yet, and how many they share."""
        found = [np.zeros(0, np.int64)]
        for shingle in self.firsts[i][self.open[self.firsts[i]]].tolist():
            begin, end = self.begins[shingle : shingle + 2]
            sets = self.sets[begin + np.searchsorted(self.sets[begin:end], i, side="right") : end]
            others = sets[group[sets] != group[i]]
            found.append(others)
            # Groups only grow, so sets of one group never need this shingle again.
            self.open[shingle] = len(others) > 0
        return np.unique(np.concatenate(found), return_counts=True)


def link_sets(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The smallest id that links reach from each set.

    `sets` hold the shingles, in ascending global order, that may occur in several sets; `sizes` count all.
    """
    n = len(sets)
    tokens, of = np.unique(np.concatenate(sets), return_inverse=True)
    paths = np.split(of.astype(">u4"), np.cumsum([len(s) for s in sets])[:-1])
    order = sorted(range(n), key=lambda i: paths[i].tobytes())
    paths, sizes, ids = [paths[i].astype(np.int64) for i in order], sizes[order], ids[order]
    lengths = np.array([len(p) for p in paths])
    # shared[i]: depth at which path i leaves path i - 1; together they are the prefix tree.
    shared = np.zeros(n + 1, np.int64)
    for i in range(1, n):
        least = min(lengths[i - 1], lengths[i])
        differ = paths[i - 1][:least] != paths[i][:least]
        shared[i] = differ.argmax() if differ.any() else least
    holders = _Holders(paths, lengths - needed(sizes, percent) + 1)
    # Links join groups; a group is named after any of its members until the end.
    group, members = np.arange(n), [[i] for i in range(n)]
    held = np.zeros(len(tokens), bool)
    overlap = np.zeros(int(lengths.max()) + 1, np.int64)
    for i in range(n - 1):
        rest, met = holders.later(i, group)
        small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
        # Beyond its first shingles a set has one less than it needs, so that many more can be shared at most.
        most = np.minimum(small, met + needed(large, percent) - 1)
        rest = rest[(100 + percent) * most >= percent * (small + large)]
        if not len(rest):
            continue
        held[paths[i]] = True
        overlap[: lengths[i] + 1] = np.arange(lengths[i] + 1)  # the walk starts on the set's own path
        depth = cut = int(lengths.max())
        for j, common in zip(rest.tolist(), np.minimum.reduceat(shared[: rest[-1] + 1], np.append(i, rest[:-1]) + 1).tolist(), strict=True):
            depth = min(depth, common)  # where path j leaves the last path walked
            if depth > cut or group[j] == group[i]:
                continue
            path = paths[j]
            overlap[depth + 1 : lengths[j] + 1] = overlap[depth] + np.cumsum(held[path[depth:]])
            depth = cut = int(lengths[j])
            total = int(overlap[lengths[j]])
            if 100 * total >= percent * (int(sizes[i]) + int(sizes[j]) - total):
                small, large = sorted((int(group[i]), int(group[j])), key=lambda g: len(members[g]))
                group[members[small]] = large
                members[large] += members[small]
                continue
            # Down a path, set i loses the shingles that the path has passed over, and the union grows by the path's own.
            most = lengths[i] - np.searchsorted(paths[i], path, side="right") + overlap[1 : lengths[j] + 1]
            least = sizes[i] + np.arange(1, lengths[j] + 1) - overlap[1 : lengths[j] + 1]
            cut = int(np.searchsorted(percent * least - 100 * most, 0, side="right"))
        held[paths[i]] = False
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    result = np.empty(n, np.int64)
    result[order] = smallest[group]
    return result


def _clusters(table: pa.Table) -> Iterator[pa.Table]:
    """Rows of each cluster, one row for each class."""
    cluster, kind = table["cluster"].to_numpy(), table["class"].to_numpy()
    order = np.lexsort((kind, cluster))
    fresh = np.append(True, (cluster[order][1:] != cluster[order][:-1]) | (kind[order][1:] != kind[order][:-1]))
    order = order[fresh]
    edges = np.flatnonzero(np.diff(cluster[order])) + 1
    for part in np.split(order, edges):
        yield table.take(part)


def near_copies(documents: DataFrame, percent: int = 80, width: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents that links connect.

    Returns one row per input row: id, n_shingles and component_id, the smallest id reachable by links.
    Letters A-Z count as a-z.  A NULL, empty or blank text has no shingles and links with nothing; neither
    does a row whose id is NULL, whose component_id is NULL.  Rows that repeat an id are separate
    documents; they share a component_id only if links connect them.  Other columns are ignored.
    """
    size = text_size(documents, text)
    n_buckets = max(1, -(-size // BUCKET_BYTES))
    blocks = into_blocks(documents, size, doc_id, text)

    def ask(block: pa.Table) -> pa.Table:
        own = _Shingles(block, width, n_buckets)
        counts = np.minimum(own.count, 0xFFFF).astype(np.uint16)
        rows = [(bucket, own.block, own.keys[part].astype(np.uint32).tobytes(), counts[part].tobytes()) for bucket, part in by_bucket(own.buckets)]
        return pa.table([list(x) for x in zip(*rows, strict=True)] or [[]] * 4, schema=PACKET_ARROW)

    def commonness(bucket: pa.Table) -> list[bytes]:
        """0 for a shingle of one document, else 1 to 63 as more documents have it."""
        keys, lengths = unpack(bucket["keys"], np.uint32)
        _, of = np.unique(keys, return_inverse=True)
        totals = np.bincount(of, weights=unpack(bucket["extra"], np.uint16)[0])
        return pack_each(np.minimum(np.log2(totals) * 2, 63).astype(np.uint8)[of], lengths)

    def ordered_sets(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Shingles(block, width, n_buckets)
        told = dict(zip(answers["bucket"].to_pylist(), answers["answers"].to_pylist(), strict=True))
        common = np.zeros(len(own.keys), np.uint64)
        for bucket, part in by_bucket(own.buckets):
            common[part] = np.frombuffer(told[bucket], np.uint8)
        ranked = (common << np.uint64(_HASH_BITS)) | (own.keys >> np.uint64(64 - _HASH_BITS))
        sizes, known = np.diff(own.bounds), own.ids.is_valid().to_pylist()
        classes, sets, seen = [], [], set()
        for i, n in enumerate(sizes.tolist()):
            keys = own.key_of[own.bounds[i] : own.bounds[i + 1]]
            again = keys[common[keys] > 0]
            if not n or not known[i] or len(again) < needed(n, percent):
                classes.append(None)
                sets.append(None)
                continue
            classes.append(int(mix(np.array([mix(own.keys[keys]).sum() + np.uint64(n)]))[0].astype(np.int64)))
            sets.append(None if classes[-1] in seen else np.sort(ranked[again]).tobytes())
            seen.add(classes[-1])
        return pa.table([own.ids, sizes, classes, sets], schema=_SETS_ARROW)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, shingles = [], []
            for n, kind, held in zip(batch["n_shingles"].to_pylist(), batch["class"].to_pylist(), batch["shingles"], strict=True):
                ordered = np.frombuffer(held.as_buffer(), np.int64)
                alone = n - len(ordered)  # shingles of one document come first and link nothing
                first = ordered[: max(0, n - needed(n, percent) + 1 - alone)]
                shingles.append(first)
                kinds.append(np.full(len(first), kind))
            yield pa.record_batch([np.concatenate(shingles), np.concatenate(kinds)], names=["shingle", "class"])

    def join(table: pa.Table) -> pa.Table:
        kinds, roots = [], []
        for part in _clusters(table):
            ids = part["class"].to_numpy()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in part["shingles"]]
            kinds.append(ids)
            roots.append(link_sets(ids, part["n_shingles"].to_numpy(), sets, percent) if len(ids) > 1 else ids)
        return pa.table([np.concatenate(kinds), np.concatenate(roots)], schema=_LINKS_ARROW)

    counts = answered(blocks.groupBy("block").applyInArrow(ask, PACKET), commonness)
    found = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(ordered_sets, _SETS).checkpoint()
    sets = found.where("shingles IS NOT NULL")

    # Star each prefix shingle's sets around the smallest class: joined stars are the clusters.
    prefix = sets.mapInArrow(prefixes, "shingle long, class long")
    stars = prefix.groupBy("shingle").agg(F.min("class").alias("root"))
    edges = prefix.join(stars, "shingle").where("class != root").select("class", "root").distinct()
    clusters = connected(edges, "class", "root").select(F.col("node").alias("class"), F.col("root").alias("cluster"))

    # A cluster within PART_BYTES is joined in one task; part i of a larger one meets part j in task (i, j).
    sized = sets.select("class", F.octet_length("shingles").alias("bytes")).join(clusters, "class")
    parts = sized.groupBy("cluster").agg(F.ceil(F.sum("bytes") / PART_BYTES).alias("parts"))
    own = F.pmod(F.xxhash64("class"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = clusters.join(parts, "cluster").withColumn("own", own).select("*", other.alias("other"))
    alone = F.pmod(F.xxhash64("cluster"), F.lit(max(1, size // PART_BYTES)))
    task = F.when(F.col("parts") == 1, alone).otherwise(F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")))
    tasks = sets.join(dealt.select("class", "cluster", task.alias("task")), "class")
    links = tasks.select("task", "cluster", "class", "n_shingles", "shingles").groupBy("task").applyInArrow(join, _LINKS)
    links = connected(links.where("class != root").distinct(), "class", "root").select(F.col("node").alias("class"), "root")

    copies = found.where("class IS NOT NULL").select("id", "n_shingles", "class")
    grouped = copies.join(links, "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    linked = grouped.join(least, "root").select("id", "n_shingles", "component_id")
    alone = found.where("class IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("id", doc_id)
