"""Jobs over stored corpora: each takes (spark, data_dir), reads whole tables and returns a DataFrame."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens import session
from adlens.llm import centroid_clustering, decontamination, jaccard_join, lexical_search, license_scan, lm_scores, mixing, page_text, quality_rules, substring_dedup, toxicity, url_filter, warc

#: Target weights of the training mixture; sources of one language and domain share equally.
MIXTURE = {"domain": {"crawl": 0.3, "curated": 0.7}, "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}}

#: Sites that are crawled or left out whatever their addresses contain.
SITE_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def domain() -> Column:
    """The domain of a document: the crawl, or one of the curated sources."""
    return F.when(F.col("source") == "src0", "crawl").otherwise("curated")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of 20 words seen earlier, with a digest of what is left."""
    kept = substring_dedup.remove_repeats(_table(spark, data_dir, "documents"), length=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: five-word shingles, Jaccard similarity 0.8 or more."""
    return jaccard_join.near_copies(_table(spark, data_dir, "documents"), percent=80, width=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, allowing one edit in twenty characters."""
    return decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), q=12, edit_rate=0.05)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents to read, and how often, for half the corpus at the target weights of domain, language and source."""
    documents = _table(spark, data_dir, "documents").withColumn("domain", domain())
    return mixing.mix_sources(documents, ["domain", "lang", "source"], MIXTURE, budget=0.5, max_epochs=4)


def licence_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known licence as a whole, and licence notices that fill a line of a document."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"), license_scan.known_licenses(spark))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives that hold each payload once, and list the records read back."""
    folder = session.scratch_dir(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), folder, date=f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", min_bytes=100)
    records = warc.resolve(warc.read_archives(spark, folder))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = page_text.extract_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document, and whether base limits and boosted trees keep it."""
    documents = _table(spark, data_dir, "documents")
    trees = quality_rules.fit_quality(documents, _table(spark, data_dir, "labels"))
    return quality_rules.judge(documents, trees)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt from two thirds of the labels; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scores = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document by word frequencies and by a recurrent model; a fifth is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = lm_scores.score_documents(_table(spark, data_dir, "documents"), training=~held_out)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding among 40, with its distance, how tight the clusters are and a digest of its centroid."""
    found = centroid_clustering.cluster_vectors(_table(spark, data_dir, "embeddings"), dimensions=64, clusters=40, rounds=5, first_by=F.sha2(F.concat(F.lit("2:"), F.col("vec_id")), 256))
    digests = found.centroids.select("cluster", F.sha2(F.array_join(F.transform("centroid", lambda x: x.cast("string")), ","), 256).alias("centroid_sha256"))
    sums = found.members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # a row for each cluster
    return found.members.join(F.broadcast(sums.join(digests, "cluster")), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return lexical_search.search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=50)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its address: site rules first, then a vocabulary of unwanted terms."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), SITE_RULES)
