"""Laws the results obey, on every data set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.operators.words import word_tokens
from adlens.plans import ad_reports, log_stats, people, words
from adlens.sources.files import read_table

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job", [ad_reports.area_funnel, ad_reports.app_funnel])
def test_request_funnel_narrows(spark, data_root, dataset, job):
    df = job(spark, f"{data_root}/{dataset}")
    broken = df.where(
        (F.col("origin_request") < F.col("valid_request")) | (F.col("valid_request") < F.col("ad_request"))
    )
    assert broken.count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_unique_visitors_never_exceed_page_views(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    pv = log_stats.daily_pv(spark, data_dir)
    uv = log_stats.daily_uv(spark, data_dir)
    joined = uv.join(pv, uv["day"].eqNullSafe(pv["day"]), "full")
    assert joined.count() == uv.count() == pv.count()
    assert joined.where(F.col("uv") > F.col("pv")).count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_word_counts_add_up_to_tokens(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    total = words.word_count(spark, data_dir).agg(F.sum("count")).first()[0]
    assert total == word_tokens(read_table(spark, data_dir, "word_line")).count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_age_groups_add_up_to_people(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    total = people.people_group_by_age(spark, data_dir).agg(F.sum("count")).first()[0]
    assert total == read_table(spark, data_dir, "person").count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_inner_lookup_is_left_lookup_without_misses(spark, data_root, dataset):
    data_dir = f"{data_root}/{dataset}"
    left = ad_reports.geo_lookup_left(spark, data_dir).where(F.col("start_ip").isNotNull())
    inner = ad_reports.geo_lookup_inner(spark, data_dir)
    assert left.exceptAll(inner).count() == 0 and inner.exceptAll(left).count() == 0
