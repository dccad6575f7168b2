"""Questions that blocks of documents put to all other documents.

Documents are dealt into blocks of a few megabytes of text by a hash of their id.  A block sends its
distinct keys (hashes of word sequences) to buckets, packed as arrays; each bucket holds all keys of one
hash range and answers every block with an array in the order of the keys.  Both sides stay bounded: the
numbers of blocks and buckets grow with the text, and a key that fills a third of the corpus still
reaches its bucket once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 6_000_000

PACKET = "bucket long, block long, keys binary, extra binary"
ANSWER = "block long, bucket long, answers binary"
PACKET_ARROW = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("extra", pa.binary())])
ANSWER_ARROW = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("answers", pa.binary())])


def text_size(documents: DataFrame, text: str = "text") -> int:
    """Bytes of text in a table; 0 for an empty one."""
    return documents.agg(F.sum(F.octet_length(text))).first()[0] or 0


def block_count(size: int) -> int:
    """How many blocks a table with so many bytes of text is dealt into."""
    return max(1, -(-size // BLOCK_BYTES))


def into_blocks(documents: DataFrame, size: int, doc_id: str = "doc_id", text: str = "text", *more: Column) -> DataFrame:
    """Columns block, id, text and `more`; the blocks have about BLOCK_BYTES of text each."""
    return documents.select(F.pmod(F.xxhash64(F.col(doc_id)), F.lit(block_count(size))).alias("block"), F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), *more)


def in_order(block: pa.Table) -> pa.Table:
    """The rows of a block in an order that every pass over it repeats."""
    return block.take(pc.sort_indices(block, [("id", "ascending"), ("text", "ascending")]))


def ids_of(block: pa.Table) -> np.ndarray:
    """Ids as integers; a NULL id comes after all others."""
    return pc.fill_null(block["id"], np.iinfo(np.int64).max).to_numpy()


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket in use with the positions of its keys, in their order."""
    order = np.argsort(buckets, kind="stable")
    edges = np.flatnonzero(np.diff(buckets[order])) + 1
    for part in np.split(order, edges) if len(order) else []:
        yield int(buckets[part[0]]), part


def answered(packets: DataFrame, answer: Callable[[pa.Table], list[bytes]]) -> DataFrame:
    """Put all packets of a bucket before `answer`, which returns one array for each packet."""

    def run(bucket: pa.Table) -> pa.Table:
        return pa.table([bucket["block"], bucket["bucket"], pa.array(answer(bucket), pa.binary())], schema=ANSWER_ARROW)

    return packets.groupBy("bucket").applyInArrow(run, ANSWER)


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All arrays of a binary column end to end, and the length of each."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in column]
    return np.concatenate(parts) if parts else np.zeros(0, dtype), np.array([len(x) for x in parts], np.int64)


def pack_each(values: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    """The reverse of `unpack`."""
    return [x.tobytes() for x in np.split(values, np.cumsum(lengths)[:-1])]
