"""Quality rules: base limits on document statistics, and boosted trees for what the limits let pass.

The trees are fitted to labelled documents.  Statistics that only ever speak against a text, such as the share
of symbols or of repeated lines, are constrained to lower its score, so no text gains by having more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.trees import Trees, fit
from adlens.llm.words import Words, mix, read_words, slices

SAMPLE_ROWS = 12_000  # labelled documents that the trees are fitted to, about
REPEAT_WINDOW = 8  # words of a repeated passage

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features of the trees, and whether more of each may raise (1) or lower (-1) the score, or both (0).
FEATURES = {
    "words": 0, "chars_per_word": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1, "upper_case": -1, "digits": 0,
    "exclamations": -1, "bars_per_word": -1, "full_stops": 0, "commas": 0, "lines_per_word": 0, "distinct_words": 0, "non_ascii": 0,
}

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a window found twice or more in that text."""
    hashes, fits = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(fits)
    keys = mix(hashes[starts] + words.text_of[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.append(same, False) | np.append(False, same) if len(order) else same
    marks = np.zeros(len(words.hashes) + 1, np.int64)
    marks[starts[order[again]]] += 1
    marks[starts[order[again]] + REPEAT_WINDOW] -= 1
    covered = np.append(0, np.cumsum(np.cumsum(marks[:-1]) > 0))
    return np.diff(covered[words.bounds])


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The COUNTS and the FEATURES of each text, a row for each."""
    words = read_words(texts)
    data, offsets = words.data, words.offsets

    def per_text(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(chosen), offsets)).astype(np.int64)

    space = np.isin(data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    chars = per_text(((data & 0xC0) != 0x80) & ~space)
    raw = data.tobytes()
    lines = np.array([_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], np.int64)
    counts = np.stack([words.counts, chars, per_text(_SYMBOLS[data]), lines, _repeated_words(words)], axis=1)

    distinct = np.unique(mix(words.hashes + words.text_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    n, size = np.maximum(words.counts, 1), np.maximum(chars, 1)
    per_word = [counts[:, 2], lines, counts[:, 4]]
    upper = per_text((data >= ord("A")) & (data <= ord("Z")))
    digits = per_text((data >= ord("0")) & (data <= ord("9")))
    marks = [per_text(data == ord(c)) for c in "!|.,\n"]
    own = np.bincount(words.text_of[distinct], minlength=len(texts))
    features = [np.log1p(words.counts), chars / n, *(x / n for x in per_word), upper / size, digits / size, *(x / n for x in marks), own / n, per_text(data >= 0xC0) / size]
    return counts, np.stack(features, axis=1)


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> Trees:
    """Trees for the label of about `sample_rows` labelled documents, chosen by a hash of their ids."""
    held = labels.where(F.col(label).isNotNull()).select(doc_id, label)
    share = min(1.0, sample_rows / max(1, held.count()))
    chosen = held.where(F.pmod(F.xxhash64(doc_id, F.lit(label)), F.lit(1 << 20)) < int(share * (1 << 20)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            rows = measure(batch["text"])[1]
            yield pa.record_batch([batch["label"], pa.array([x.tobytes() for x in rows], pa.binary())], names=["label", "features"])

    texts = documents.select(doc_id, F.col(text).alias("text")).join(F.broadcast(chosen), doc_id)
    found = texts.select(F.col(label).cast("double").alias("label"), "text").mapInArrow(run, "label double, features binary").toArrow()
    rows = np.frombuffer(b"".join(found["features"].to_pylist()), np.float64).reshape(-1, len(FEATURES))
    return fit(rows, found["label"].to_numpy(), np.array(list(FEATURES.values())))


def judge(documents: DataFrame, trees: Trees, min_words: int = 20, max_repeated: int = 30, threshold: float = 0.5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics and verdict of each document.

    Returns one row per input row: id, the COUNTS, base_failed (fewer than `min_words` words, or more than
    `max_repeated` percent of them in repeated passages), score and kept.  A NULL or empty text has no words
    and fails.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            counts, features = measure(batch["text"])
            failed = (counts[:, 0] < min_words) | (100 * counts[:, 4] > max_repeated * counts[:, 0])
            score = trees.score(features)
            columns = [batch[doc_id], *counts.T, failed, score, ~failed & (score >= threshold)]
            yield pa.record_batch([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=[doc_id, *COUNTS, "base_failed", "score", "kept"])

    kind = documents.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, score double, kept boolean"
    return documents.select(doc_id, F.col(text).alias("text")).mapInArrow(run, schema)
