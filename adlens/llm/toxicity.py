"""Toxicity scores from many weak voters, a label model and a linear classifier.

Voters are words (a lexicon) and word beginnings (patterns).  Each votes "toxic" on the texts that hold it and
abstains on others.  The voters come from labelled examples, so they follow the languages of the corpus.

A generative label model then explains the votes alone: every text has a hidden true label, and each voter speaks
up at one rate in toxic texts and another in clean ones.  Voters that repeat each other, as a word and its
beginning do, are seen from their correlation and share one vote's weight.  Expectation maximisation fits rates
and correlations.  The given labels choose the voters and have no other part.  A linear classifier is
trained on the model's posterior labels and scores any text.

The driver only passes on term hashes and weights: tasks count, and one task fits the model to the bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import Words, mix, slices, split_words, text_bytes

SAMPLE_ROWS = 16_000  # labelled texts that the model is fitted to, about
MOST_VOTERS = 400
PREFIXES = range(4, 12)  # bytes of a word's beginning that can be a pattern
NO_VOTE = 0.02  # chance that a text without any vote is toxic
LEAST_TEXTS = 4  # toxic examples that a voter must be seen in

#: Anything but a letter separates words here.
_LETTERS = np.where([chr(c).isalpha() or c >= 0x80 for c in range(256)], np.arange(256), 0x20).astype(np.uint8)
_FILTER_BITS = 20


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words, then of all word beginnings of each length, with the text of each."""
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    words: Words = split_words(_LETTERS[data], offsets)
    yield words.hashes, words.text_of
    ends = np.append(words.starts[1:], len(data))
    begun, text_of, starts = np.zeros(len(ends), np.uint64), words.text_of, words.starts
    for length in range(1, PREFIXES.stop):
        longer = ends - starts >= length
        longer[longer] = _LETTERS[data[starts[longer] + length - 1]] != 0x20
        begun, text_of, starts, ends = begun[longer], text_of[longer], starts[longer], ends[longer]
        begun = mix(begun + data[starts + length - 1] + np.uint64(length << 8))
        if length in PREFIXES:
            yield begun, text_of


def _holders(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text once with each term that it holds: positions of the text and of the term; `terms` are sorted."""
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[terms >> np.uint64(64 - _FILTER_BITS)] = True
    pairs = [np.zeros(0, np.int64)]
    for hashes, text_of in _terms(texts) if len(terms) else ():
        at = np.flatnonzero(maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        term = np.minimum(np.searchsorted(terms, hashes[at]), len(terms) - 1)
        held = terms[term] == hashes[at]
        pairs.append(np.unique(text_of[at[held]] * len(terms) + term[held]))
    return np.divmod(np.concatenate(pairs), max(len(terms), 1))


@dataclass
class ToxicityModel:
    """Sorted hashes of the voters, the classifier's weight for each, and its bias."""

    voters: np.ndarray
    weights: np.ndarray
    bias: float

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Texts by voters: 1 where the text holds the voter's word or pattern."""
        votes = np.zeros((len(texts), len(self.voters)), np.float32)
        votes[_holders(texts, self.voters)] = 1
        return votes

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.votes(texts) @ self.weights + self.bias)))


def _text_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All terms of some texts, and how many of the texts hold each."""
    held = [np.zeros(0, np.uint64)]
    for hashes, text_of in _terms(texts):
        order = np.lexsort((hashes, text_of))
        fresh = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (text_of[order][1:] != text_of[order][:-1]))[: len(order)]
        held.append(hashes[order[fresh]])
    return np.unique(np.concatenate(held), return_counts=True)


def _in_toxic(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Terms that enough toxic examples hold, sorted, and how many hold each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for whole in batches for part in slices(whole)):
            terms, count = _text_counts(part["text"])
            yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(count)], names=["term", "texts"])

    counted = examples.where("toxic = 1").select("text").mapInArrow(run, "term long, texts long")
    found = counted.groupBy("term").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= LEAST_TEXTS).toArrow()
    terms = found["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return terms[order], found["texts"].to_numpy()[order]


def choose_voters(examples: DataFrame, share: float) -> np.ndarray:
    """Terms seen far more often in toxic examples than in clean ones; `share` of the examples are toxic."""
    terms, bad = _in_toxic(examples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(terms), np.int64)
        for part in (part for whole in batches for part in slices(whole)):
            seen += np.bincount(_holders(part["text"], terms)[1], minlength=len(terms))
        yield pa.record_batch([pa.array([seen.tobytes()], pa.binary())], names=["seen"])

    seen = np.zeros(len(terms), np.int64)
    for row in examples.select("text").mapInArrow(count, "seen binary").toLocalIterator():
        seen += np.frombuffer(row.seen, np.int64)
    gain = np.where(bad > seen * (1 + share) / 2, bad * np.log((bad + share) / (seen + 1) / share), 0)
    best = np.argsort(-gain, kind="stable")[:MOST_VOTERS]
    return np.sort(terms[best[gain[best] > 0]])


def label_model(votes: np.ndarray, turns: int = 30) -> np.ndarray:
    """Chance that each text is toxic, from correlated votes.

    A vote counts by how much oftener its voter speaks up in toxic texts than in clean ones.  A voter whose votes
    correlate with others' by r repeats r**3 of a vote of each: nearly all of a copy, little of one that
    merely occurs in the same kind of text.  Silence says nothing, as most toxic texts use few of the terms.
    Where all voters repeat each other, there is nothing to tell good ones from poor ones by, and any vote
    counts as it was chosen: for a toxic text, nine times in ten.
    """
    votes = votes.astype(np.float32)
    chance = as_chosen = np.where(votes.any(axis=1), 0.9, NO_VOTE)
    for _ in range(turns):
        classes = [chance, 1 - chance]
        toxic, clean = ((c.astype(np.float32) @ votes + 0.1) / (c.sum() + 1) for c in classes)
        apart = votes - np.stack(classes, axis=1).astype(np.float32) @ np.stack([toxic, clean]).astype(np.float32)
        together = apart.T @ apart
        spread = np.sqrt(np.diag(together)) + 1e-6
        repeats = (np.clip(together / np.outer(spread, spread), 0, 1) ** 3).sum(axis=1)
        weights = np.log(toxic / clean) / np.maximum(repeats, 1)
        chance = 1 / (1 + np.exp(-np.clip(np.log(NO_VOTE / (1 - NO_VOTE)) + votes @ weights.astype(np.float32), -30, 30)))
    return chance if (chance > 0.5).any() else as_chosen


def train_classifier(votes: np.ndarray, target: np.ndarray, ridge: float = 0.1, turns: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps; only the weights are held back, not the bias."""
    rows = np.concatenate([votes, np.ones((len(votes), 1))], axis=1).astype(np.float32)
    weights, hold = np.zeros(rows.shape[1]), np.append(np.full(votes.shape[1], ridge), 1e-6)
    for _ in range(turns):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights.astype(np.float32), -30, 30)))
        bend = (rows * (chance * (1 - chance) + 1e-6).astype(np.float32)[:, None]).T @ rows + np.diag(hold)
        weights += np.linalg.solve(bend, (target - chance).astype(np.float32) @ rows - hold * weights)
    return weights[:-1], float(weights[-1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit to about `sample_rows` labelled texts, chosen by a hash of their ids.

    Without toxic examples there are no voters and every text gets the share of toxic labels.
    """
    held = labels.where(F.col(label).isNotNull()).select(doc_id, label)
    share = min(1.0, sample_rows / max(1, held.count()))
    chosen = held.where(F.pmod(F.xxhash64(doc_id, F.lit(label)), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows, n_toxic = chosen.agg(F.count("*"), F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0))).first()
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(0.5 / (rows + 0.5))))
    examples = documents.select(doc_id, F.col(text).alias("text")).join(F.broadcast(chosen), doc_id).select("text", F.col(label).cast("long").alias("toxic"))
    model = ToxicityModel(choose_voters(examples, (n_toxic + 1) / (rows + 2)), np.zeros(0), 0.0)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for whole in batches for part in slices(whole)):
            bits = [x.tobytes() for x in np.packbits(model.votes(part["text"]) > 0, axis=1)]
            yield pa.record_batch([pa.array(bits, pa.binary())], names=["votes"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.sort(np.array([x for batch in batches for x in batch["votes"].to_pylist()], object))  # the order of tasks doesn't matter
        bits = np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -(-len(model.voters) // 8))
        votes = np.unpackbits(bits, axis=1, count=len(model.voters))
        weights, bias = train_classifier(votes, label_model(votes))
        yield pa.record_batch([pa.array([weights]), pa.array([bias])], names=["weights", "bias"])

    found = examples.select("text").mapInArrow(vote, "votes binary").repartition(1).mapInArrow(fit, "weights array<double>, bias double").first()
    return ToxicityModel(model.voters, np.array(found.weights), found.bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns id and score, 0 to 1 and higher for texts more likely to be toxic, for each input row.

    A NULL or empty text holds no voter and gets the score of a text without votes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            yield pa.record_batch([batch[doc_id], pa.array(model.score(batch["text"]).astype(np.float64))], names=[doc_id, "score"])

    kind = documents.schema[doc_id].dataType.simpleString()
    return documents.select(doc_id, F.col(text).alias("text")).mapInArrow(run, f"`{doc_id}` {kind}, score double")
