"""Every job with a SQL statement of its result, compared with DuckDB on the stored tables.

Runs on sf0.01, sf0.1 and on the small table set with NULLs, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from adlens.plans import ad_reports, audience, daily_batch, etl, keyed_jobs, log_stats, org, people, postal, words
from adlens.streaming import jobs as streaming_jobs
from tests.oracle import assert_same_rows

JOBS = [
    (ad_reports, "ip_rules_parse"), (ad_reports, "ip_to_long"), (ad_reports, "geo_lookup_left"),
    (ad_reports, "geo_lookup_inner"), (ad_reports, "province_city_counts"),
    (ad_reports, "province_city_counts_all_days"), (ad_reports, "area_funnel"), (ad_reports, "app_funnel"),
    (ad_reports, "area_report"), (ad_reports, "app_report"), (ad_reports, "area_report_all_days"),
    (ad_reports, "app_report_all_days"), (ad_reports, "top_cities_per_province"),
    (ad_reports, "isp_event_counts"), (ad_reports, "app_spend_top_k"), (ad_reports, "hot_ip_top_k"),
    (ad_reports, "unmatched_ip_report"),
    (people, "people_age_filter"), (people, "people_age_plus"), (people, "people_group_by_age"),
    (people, "people_flatten_info"), (people, "people_conform"), (people, "city_group_having"),
    (people, "people_json_export"), (people, "people_json_to_parquet"), (people, "table_load_by_format"),
    (people, "person_line_parse"), (people, "person_line_parse_strict"), (people, "people_age_between"),
    (people, "person_names_text_export"), (people, "hobby_count"), (people, "hobbies_per_person"), (people, "catalog_insert_values"),
    (postal, "postal_filter_state"), (postal, "postal_large_renamed"), (postal, "postal_top_k"),
    (postal, "postal_top_k_sql"), (postal, "postal_parquet_export"),
    (org, "emp_dept_join"), (org, "emp_dept_broadcast_join"), (org, "emp_count_by_dept"),
    (org, "self_join_filtered"),
    (words, "word_count"), (words, "word_count_top_k"), (words, "word_count_sorted_export"),
    (log_stats, "daily_pv"), (log_stats, "daily_uv"), (log_stats, "late_arrival_counts"),
    (log_stats, "raw_log_validate"), (log_stats, "app_name_conflicts"), (log_stats, "hourly_request_counts"),
    (log_stats, "table_row_counts"), (log_stats, "rule_overlap_check"),
    (keyed_jobs, "keyed_table_create"), (keyed_jobs, "keyed_insert_new"), (keyed_jobs, "keyed_update_existing"),
    (keyed_jobs, "keyed_upsert"), (keyed_jobs, "keyed_table_rename"), (keyed_jobs, "keyed_table_replace"),
    (keyed_jobs, "app_report_keyed_replace"), (keyed_jobs, "ods_upsert_by_ip"),
    (audience, "user_sessions"), (audience, "user_retention"), (audience, "click_display_match"),
    (audience, "app_audience_overlap"),
    (daily_batch, "daily_ad_batch"), (daily_batch, "batch_rerun"), (daily_batch, "batch_purge"),
    (daily_batch, "batch_catalog_restore"),
    (streaming_jobs, "stream_word_count"), (streaming_jobs, "stream_daily_uv"),
    (streaming_jobs, "stream_area_funnel"),
    (etl, "ods_one_per_address"),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize(("module", "name"), JOBS, ids=[name for _, name in JOBS])
def test_job_matches_sql(spark, data_root, dataset, module, name):
    data_dir = f"{data_root}/{dataset}"
    result = getattr(module, name)(spark, data_dir)
    assert_same_rows(result, getattr(module, f"{name.upper()}_SQL"), data_dir)
