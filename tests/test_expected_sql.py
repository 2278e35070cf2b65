"""Every exact job against its expected-result SQL on DuckDB, at scale factor 0.01."""

from __future__ import annotations

import pytest

from streamtally.plans import ads, ads_sql, devices, devices_sql, feeds, feeds_sql
from streamtally.plans import trending, trending_sql, words, words_sql
from streamtally.sources import lookup
from streamtally.streaming import device_state
from tests.compare import assert_same

CASES = {
    "ad_campaign_report": (ads.ad_campaign_report, ads_sql.CAMPAIGN_REPORT_SQL, None),
    "campaign_audience_overlap": (ads.campaign_audience_overlap, ads_sql.AUDIENCE_OVERLAP_SQL, None),
    "device_current_state": (device_state.device_current_state, devices_sql.DEVICE_CURRENT_STATE_SQL, None),
    "hashtag_surges": (trending.hashtag_surges, trending_sql.HASHTAG_SURGES_SQL, None),
    "ad_events_parsed": (ads.ad_events_parsed, ads_sql.AD_EVENTS_PARSED_SQL, None),
    "ad_rejects": (ads.ad_rejects, ads_sql.AD_REJECTS_SQL, None),
    "ad_reject_summary": (ads.ad_reject_summary, ads_sql.REJECT_SUMMARY_SQL, None),
    "ad_view_events": (ads.ad_view_events, ads_sql.AD_VIEW_EVENTS_SQL, None),
    "ad_views_enriched": (ads.ad_views_enriched, ads_sql.AD_VIEWS_ENRICHED_SQL, None),
    "ad_batch_window_counts": (ads.ad_batch_window_counts, ads_sql.BATCH_WINDOW_COUNTS_SQL, None),
    "ad_campaign_event_counts": (
        ads.ad_campaign_event_counts,
        ads_sql.CAMPAIGN_EVENT_COUNTS_SQL,
        None,
    ),
    "ad_groups_per_batch": (ads.ad_groups_per_batch, ads_sql.GROUPS_PER_BATCH_SQL, None),
    "ad_counter_history": (ads.ad_counter_history, ads_sql.COUNTER_HISTORY_SQL, None),
    "ad_window_latency": (ads.ad_window_latency, ads_sql.WINDOW_LATENCY_SQL, None),
    "ad_late_views": (ads.ad_late_views, ads_sql.LATE_VIEWS_SQL, None),
    "ad_lookup_misses": (ads.ad_lookup_misses, ads_sql.LOOKUP_MISSES_SQL, None),
    "ad_campaign_views_watermarked": (
        ads.ad_campaign_views_watermarked,
        ads_sql.WATERMARKED_VIEWS_SQL,
        None,
    ),
    "ad_window_registry": (
        ads.ad_window_registry,
        ads_sql.WINDOW_REGISTRY_ORDER_SQL,
        ["campaign_id", "window_time", "first_tick", "position"],
    ),
    "device_events_typed": (devices.device_events_typed, devices_sql.DEVICE_EVENTS_TYPED_SQL, None),
    "device_rejects": (devices.device_rejects, devices_sql.DEVICE_REJECTS_SQL, None),
    "device_activity_event_time": (
        devices.device_activity_event_time,
        devices_sql.DEVICE_ACTIVITY_EVENT_TIME_SQL,
        None,
    ),
    "device_activity_processing_time": (
        devices.device_activity_processing_time,
        devices_sql.DEVICE_ACTIVITY_PROCESSING_TIME_SQL,
        None,
    ),
    "device_signal_window_stats": (
        devices.device_signal_window_stats,
        devices_sql.DEVICE_SIGNAL_WINDOW_STATS_SQL,
        None,
    ),
    "device_late_updates": (devices.device_late_updates, devices_sql.DEVICE_LATE_UPDATES_SQL, None),
    "device_activity_watermarked": (
        devices.device_activity_watermarked,
        devices_sql.DEVICE_ACTIVITY_WATERMARKED_SQL,
        None,
    ),
    "line_tokens": (words.line_tokens, words_sql.LINE_TOKENS_SQL, None),
    "word_count_per_batch": (words.word_count_per_batch, words_sql.WORD_COUNT_PER_BATCH_SQL, None),
    "word_count_repartitioned": (
        words.word_count_repartitioned,
        words_sql.WORD_COUNT_PER_BATCH_SQL,
        None,
    ),
    "word_count_running": (words.word_count_running, words_sql.WORD_COUNT_RUNNING_SQL, None),
    "word_count_trailing_60s": (
        words.word_count_trailing_60s,
        words_sql.WORD_COUNT_TRAILING_60S_SQL,
        None,
    ),
    "word_count_cumulative": (
        words.word_count_cumulative,
        words_sql.WORD_COUNT_CUMULATIVE_SQL,
        None,
    ),
    "word_count_trailing_zeros": (
        words.word_count_trailing_zeros,
        words_sql.WORD_COUNT_TRAILING_ZEROS_SQL,
        None,
    ),
    "word_state_per_record": (
        words.word_state_per_record,
        words_sql.WORD_STATE_PER_RECORD_SQL,
        None,
    ),
    "word_state_seeded": (words.word_state_seeded, words_sql.WORD_STATE_SEEDED_SQL, None),
    "word_count_record_state": (
        words.word_count_record_state,
        words_sql.WORD_COUNT_RECORD_STATE_SQL,
        None,
    ),
    "word_state_resets": (words.word_state_resets, words_sql.WORD_STATE_RESETS_SQL, None),
    "word_count_custom_fold": (
        words.word_count_custom_fold,
        words_sql.WORD_COUNT_CUSTOM_FOLD_SQL,
        None,
    ),
    "word_labels": (lookup.word_labels, words_sql.WORD_LABELS_SQL, None),
    "word_label_rejects": (lookup.word_label_rejects, words_sql.WORD_LABEL_REJECTS_SQL, None),
    "mqtt_skipped_payloads": (feeds.mqtt_skipped_payloads, feeds_sql.MQTT_SKIPPED_PAYLOADS_SQL, None),
    "enriched_word_count": (words.enriched_word_count, words_sql.ENRICHED_WORD_COUNT_SQL, None),
    "trending_hashtags_statuses": (
        trending.trending_hashtags_statuses,
        trending_sql.TRENDING_HASHTAGS_STATUSES_SQL,
        None,
    ),
    "hashtag_rank_per_batch": (
        trending.hashtag_rank_per_batch,
        trending_sql.HASHTAG_RANK_PER_BATCH_SQL,
        None,
    ),
    "trending_tag_totals": (
        trending.trending_tag_totals,
        trending_sql.TRENDING_TAG_TOTALS_SQL,
        None,
    ),
    "trending_report_lines": (
        trending.trending_report_lines,
        trending_sql.TRENDING_REPORT_LINES_SQL,
        None,
    ),
    "trending_hashtags_event_time": (
        trending.trending_hashtags_event_time,
        trending_sql.TRENDING_HASHTAGS_EVENT_TIME_SQL,
        None,
    ),
    "trending_hashtags_topic": (
        trending.trending_hashtags_topic,
        trending_sql.TRENDING_HASHTAGS_TOPIC_SQL,
        None,
    ),
    "hashtag_occurrences": (
        trending.hashtag_occurrences,
        trending_sql.HASHTAG_OCCURRENCES_SQL,
        None,
    ),
    "topic_message_values": (feeds.topic_message_values, feeds_sql.TOPIC_MESSAGE_VALUES_SQL, None),
    "status_threads": (feeds.status_threads, feeds_sql.STATUS_THREADS_SQL, None),
    "status_text": (feeds.status_text, feeds_sql.STATUS_TEXT_SQL, None),
    "mqtt_topic_text": (feeds.mqtt_topic_text, feeds_sql.MQTT_TOPIC_TEXT_SQL, None),
    "mqtt_word_count": (feeds.mqtt_word_count, feeds_sql.MQTT_WORD_COUNT_SQL, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(name, spark, sf001, duck_sf001):
    job, sql, columns = CASES[name]
    assert_same(job(spark, sf001), duck_sf001, sql, columns)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql_on_odd_rows(name, spark, odd, duck_odd):
    """The same comparison on tables with nulls, repeated rows and repeated keys."""
    job, sql, columns = CASES[name]
    assert_same(job(spark, odd), duck_odd, sql, columns)
