"""Log-likelihood of whole documents under a recurrent language model and under word frequencies.

Every block of documents asks how often each of its words occurs in the training documents, so the word counts
cover the whole corpus.  The recurrent network knows the most frequent words of these counts; a rarer word costs
the network's "other word" and then its own share of all rare words.

The network learns from every training document.  One block gives it a start; then, in rounds of growing size,
each block improves the common weights on its own and the results are averaged.  So the number of rounds grows
with the logarithm of the corpus, and no task reads more than a block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.blocks import PACKET, PACKET_ARROW, block_count, by_bucket, in_order, into_blocks, pack_each, text_size, unpack
from adlens.llm.recurrent import END, OTHER, Network
from adlens.llm.words import Words, read_words

VOCABULARY = 1_000
STATE = 24
LATER = {"n_rows": 256, "window": 12, "passes": 1, "least_turns": 1}  # training in the rounds after the first
BUCKET_BYTES = 24_000_000  # text per bucket of the word counts
GROWTH = 8  # blocks of a training round for each one of the round before, at most
MERGED = 64  # networks averaged at a time

_COUNTS = "block long, bucket long, counts binary, words long, tokens long, frequent array<struct<word:long,count:long>>"
_COUNTS_ARROW = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("counts", pa.binary()), ("words", pa.int64()), ("tokens", pa.int64()), ("frequent", pa.list_(pa.struct([("word", pa.int64()), ("count", pa.int64())])))])
_LEARNT = "block long, tokens long, weights binary"
_LEARNT_ARROW = pa.schema([("block", pa.int64()), ("tokens", pa.int64()), ("weights", pa.binary())])
_SCORES = "id long, training boolean, n_tokens long, n_known long, base double, model double, n_rare long"


def own_ids(kinds: np.ndarray, vocabulary: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The network's id of each word hash; OTHER for those outside the sorted vocabulary."""
    if not len(vocabulary):
        return np.full(len(kinds), OTHER)
    place = np.minimum(np.searchsorted(vocabulary, kinds), len(vocabulary) - 1)
    return np.where(vocabulary[place] == kinds, ids[place], OTHER)


def merge(learnt: pa.Table) -> pa.Table:
    """One row with the mean of all weights, by the tokens that they have seen."""
    learnt = learnt.sort_by("block")
    tokens = learnt["tokens"].to_numpy()
    mean = sum(np.frombuffer(x.as_buffer(), np.float32) * (n / tokens.sum()) for x, n in zip(learnt["weights"], tokens, strict=True))
    return pa.table([[learnt["block"][0].as_py()], [tokens.sum()], [mean.astype(np.float32).tobytes()]], schema=_LEARNT_ARROW)


def learn_round(blocks: DataFrame, begin: int, end: int, network: Network, vocabulary: np.ndarray, ids: np.ndarray) -> Network:
    """The mean of what the training rows of each block from `begin` to `end` make of a network."""

    def learn(block: pa.Table) -> pa.Table:
        words = read_words(in_order(block)["text"], fold_case=True)
        stream = np.insert(own_ids(words.hashes, vocabulary, ids), words.bounds[1:], END)
        own = network.with_weights(network.packed())
        own.train(stream, **({} if begin == 0 else LATER))
        return pa.table([[block["block"][0].as_py()], [len(stream)], [own.packed().tobytes()]], schema=_LEARNT_ARROW)

    learnt = blocks.where(F.col("training") & (F.col("block") >= begin) & (F.col("block") < end)).groupBy("block").applyInArrow(learn, _LEARNT)
    parts = end - begin
    while parts > MERGED:
        parts = -(-parts // MERGED)
        learnt = learnt.withColumn("block", F.pmod("block", F.lit(parts))).groupBy("block").applyInArrow(merge, _LEARNT)
    found = learnt.toArrow()
    return network.with_weights(np.frombuffer(merge(found)["weights"][0].as_py(), np.float32)) if len(found) else network


def fit_network(blocks: DataFrame, n_blocks: int, vocabulary: np.ndarray, ids: np.ndarray) -> Network:
    """A network trained on all training rows of the blocks; `ids` has the id of each hash of the sorted vocabulary."""
    rounds = next(k for k in range(64) if GROWTH**k >= n_blocks)
    ends = [1, *(math.ceil(n_blocks ** (k / rounds) - 1e-6) for k in range(1, rounds + 1))]
    network = Network.fresh(len(vocabulary) + 2, STATE)
    for begin, end in zip([0, *ends], ends, strict=False):
        network = learn_round(blocks, begin, end, network, vocabulary, ids)
    return network


def score_documents(documents: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of each text, end included, by word frequencies (base_score) and by the model (score).

    `training` says which rows the model learns from.  Returns one row per input row: id, training, n_tokens,
    n_known (tokens that occur in training), train_tokens, base_score and score.  A NULL or empty text is its end
    alone.  Without training rows every word is unknown.  Other columns are ignored.
    """
    size = text_size(documents, text)
    n_buckets = max(1, -(-size // BUCKET_BYTES))
    blocks = into_blocks(documents, size, doc_id, text, F.coalesce(training, F.lit(False)).alias("training"))

    def read(block: pa.Table) -> tuple[pa.Table, Words, np.ndarray, np.ndarray, np.ndarray]:
        """Rows, words, distinct words, the distinct word of each word, and the buckets."""
        table = in_order(block)
        words = read_words(table["text"], fold_case=True)
        kinds, of = np.unique(words.hashes, return_inverse=True)
        return table, words, kinds, of, ((kinds >> np.uint64(40)) % np.uint64(n_buckets)).astype(np.int64)

    def ask(block: pa.Table) -> pa.Table:
        table, words, kinds, of, buckets = read(block)
        learnt = table["training"].to_numpy()[words.text_of]
        counts = np.bincount(of[learnt], minlength=len(kinds)).astype(np.uint32)
        number = block["block"][0].as_py()
        rows = [(bucket, number, kinds[part].tobytes(), counts[part].tobytes()) for bucket, part in by_bucket(buckets)]
        return pa.table([list(x) for x in zip(*rows, strict=True)] or [[]] * 4, schema=PACKET_ARROW)

    def count(bucket: pa.Table) -> pa.Table:
        keys, lengths = unpack(bucket["keys"], np.uint64)
        kinds, of = np.unique(keys, return_inverse=True)
        totals = np.bincount(of, unpack(bucket["extra"], np.uint32)[0], len(kinds)).astype(np.int64)
        # The bucket's own sums and most frequent words travel with its first packet.
        sums = np.zeros((2, len(lengths)), np.int64)
        sums[:, 0] = (totals > 0).sum(), totals.sum()
        top = np.argsort(-totals, kind="stable")[: min(VOCABULARY, sums[0, 0])]
        frequent = [[{"word": w, "count": n} for w, n in zip(kinds[top].view(np.int64).tolist(), totals[top].tolist(), strict=True)], *[[]] * (len(lengths) - 1)]
        return pa.table([bucket["block"], bucket["bucket"], pa.array(pack_each(totals[of], lengths), pa.binary()), *sums, frequent], schema=_COUNTS_ARROW)

    counts = blocks.groupBy("block").applyInArrow(ask, PACKET).groupBy("bucket").applyInArrow(count, _COUNTS).checkpoint()
    frequent = counts.select(F.inline("frequent")).orderBy(F.desc("count"), "word").limit(VOCABULARY).toArrow()
    chosen = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(chosen)
    vocabulary, ids = chosen[order], order + 2
    network = fit_network(blocks, block_count(size), vocabulary, ids)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        table, words, kinds, of, buckets = read(block)
        told = dict(zip(answers["bucket"].to_pylist(), answers["counts"].to_pylist(), strict=True))
        totals = np.zeros(len(kinds), np.int64)
        for bucket, part in by_bucket(buckets):
            totals[part] = np.frombuffer(told[bucket], np.int64)
        own = own_ids(kinds, vocabulary, ids)
        known = own != OTHER
        logs, n = np.log10(totals + 0.5), len(words.counts)
        base = np.bincount(words.text_of, logs[of], n)
        rare = np.bincount(words.text_of, np.where(known, 0, logs)[of], n)
        model = network.score(own[of], words.counts) / math.log(10) + rare
        columns = [table["id"], table["training"], words.counts + 1, np.bincount(words.text_of, totals[of] > 0, n).astype(np.int64), base, model, np.bincount(words.text_of, ~known[of], n).astype(np.int64)]
        return pa.table([x if isinstance(x, pa.ChunkedArray) else pa.array(x) for x in columns], names=[c.split()[0] for c in _SCORES.split(", ")])

    scores = blocks.groupBy("block").cogroup(counts.select("block", "bucket", "counts").groupBy("block")).applyInArrow(score, _SCORES)

    # What depends on the whole corpus is the same for each token, so it is added last.
    ends = documents.where(training).count()
    words, tokens = (x or 0 for x in counts.agg(F.sum("words"), F.sum("tokens")).first())
    rare_words, rare_tokens = words - len(chosen), tokens - int(frequent["count"].to_numpy().sum())
    all_tokens = tokens + ends
    base = F.col("base") + math.log10(ends + 0.5) - F.col("n_tokens") * math.log10(all_tokens + 0.5 * (words + (ends > 0) + 1))
    model = F.col("model") - F.col("n_rare") * math.log10(rare_tokens + 0.5 * (rare_words + 1))
    known = F.col("n_known") + int(ends > 0)
    return scores.select(F.col("id").alias(doc_id), "training", "n_tokens", known.alias("n_known"), F.lit(all_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), model.alias("score"))
