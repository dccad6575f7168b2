"""From raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, data_dir), works on all that its predecessor kept and returns a DataFrame, which
is written and read back before the next stage.  All but the last return the columns of documents: doc_id, text,
lang, source and n_chars.  Rows that repeat an id stay or go together; rows without an id always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens import session
from adlens.llm import decontamination, jaccard_join, mixing, substring_dedup, toxicity
from adlens.llm.jobs import MIXTURE, domain


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not among those rejected."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents with a toxicity score of 0.7 or more."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, toxicity.score_toxicity(docs, model).where("score >= 0.7"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, jaccard_join.near_copies(docs, percent=80, width=5).where("component_id != doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that an earlier document, or the same one, already has."""
    kept = substring_dedup.remove_repeats(docs, length=20, keep_layout=True, carry=["lang", "source"])
    return kept.select("doc_id", "text", "lang", "source", F.char_length("text").cast("long").alias("n_chars"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark item, short ones aside, as those occur by chance."""
    return _without(docs, decontamination.find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), q=12, edit_rate=0.05).where("NOT short"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How often to read each document for a corpus of the same size at the target weights."""
    return mixing.mix_sources(docs.withColumn("domain", domain()), ["domain", "lang", "source"], MIXTURE, budget=1.0, max_epochs=4)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = session.scratch_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
