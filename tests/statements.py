"""Maps each plan to the DuckDB reference query that defines its expected output."""

from footfall.plans import behaviour, decoding, ingestion, live, tables, topics, traffic

SQL_STATEMENTS = {
    ingestion.publish_events: ingestion.PUBLISHED_RECORDS_SQL,
    ingestion.register_and_publish: ingestion.REPUBLISHED_CLICKS_SQL,
    ingestion.ingest_clicks: ingestion.TOPIC_CLICKS_SQL,
    ingestion.clicks_by_company_end_to_end: ingestion.CLICKS_BY_COMPANY_SQL,
    ingestion.stream_sql_insert: ingestion.PURCHASE_FEED_SQL,
    ingestion.land_raw_events: ingestion.LANDED_RAW_EVENTS_SQL,
    ingestion.preview_events: ingestion.PREVIEWED_EVENTS_SQL,
    ingestion.quarantine_damaged_records: ingestion.DAMAGED_RECORDS_SQL,
    ingestion.halt_on_damaged_record: ingestion.READABLE_EXTENT_SQL,
    ingestion.consume_batch_from_offsets: ingestion.BATCH_EXPORT_SQL,
    decoding.unframe_records: decoding.UNFRAMED_RECORDS_SQL,
    decoding.decode_mixed_versions: decoding.MIXED_VERSIONS_SQL,
    decoding.decode_nested_records: decoding.NESTED_PROFILES_SQL,
    decoding.lenient_decode_audit: decoding.LENIENT_AUDIT_SQL,
    decoding.schema_version_adoption: decoding.VERSION_ADOPTION_SQL,
    decoding.reader_version_impact: decoding.READER_IMPACT_SQL,
    topics.latest_per_key: topics.COMPACTED_TOPIC_SQL,
    topics.expire_old_records: topics.RETENTION_REPORT_SQL,
    topics.migrate_topic_schema: topics.MIGRATED_TOPIC_SQL,
    topics.rekey_topic_by_user: topics.REKEYED_TOPIC_SQL,
    topics.replay_from_time: topics.REPLAYED_RECORDS_SQL,
    topics.consumer_lag: topics.CONSUMER_LAG_SQL,
    topics.partition_health: topics.PARTITION_HEALTH_SQL,
    topics.conflicting_event_ids: topics.CONFLICTING_EVENTS_SQL,
    topics.watermark_delay_tradeoff: topics.LATE_BY_DELAY_SQL,
    topics.repair_event_times: topics.REPAIRED_EVENTS_SQL,
    tables.views_by_page: tables.VIEWS_BY_PAGE_SQL,
    tables.landed_sql_metrics: tables.LANDED_METRICS_SQL,
    tables.run_user_sql: tables.CLICKS_BY_TABLE_SQL,
    tables.retype_landed_events: tables.RETYPED_EVENTS_SQL,
    tables.landed_column_quality: tables.COLUMN_QUALITY_SQL,
    tables.dedupe_stored_clicks: tables.DEDUPED_CLICKS_SQL,
    tables.merge_topic_into_clicks: tables.MERGED_CLICKS_SQL,
    tables.reconcile_topic_and_table: tables.RECONCILED_HOURS_SQL,
    tables.backfill_click_days: tables.BACKFILLED_CLICKS_SQL,
    tables.erase_deleted_users: tables.CLICKS_AFTER_ERASURE_SQL,
    tables.profile_history: tables.TIER_HISTORY_SQL,
    tables.clicks_by_tier_as_of: tables.CLICKS_BY_TIER_SQL,
    traffic.hourly_traffic: traffic.HOURLY_TRAFFIC_SQL,
    traffic.company_action_cube: traffic.ACTION_CUBE_SQL,
    traffic.top_pages_per_company: traffic.TOP_PAGES_SQL,
    traffic.trending_pages: traffic.TRENDING_PAGES_SQL,
    traffic.traffic_anomaly_scores: traffic.ANOMALY_SCORES_SQL,
    traffic.heavy_hitters: traffic.HEAVY_HITTERS_SQL,
    traffic.active_users: traffic.ACTIVE_USERS_SQL,
    traffic.retention_cohorts: traffic.RETENTION_COHORTS_SQL,
    traffic.weekly_user_flows: traffic.WEEKLY_USER_FLOWS_SQL,
    traffic.high_rate_users: traffic.HIGH_RATE_USERS_SQL,
    behaviour.user_sessions: behaviour.USER_SESSIONS_SQL,
    behaviour.concurrent_sessions: behaviour.CONCURRENT_SESSIONS_SQL,
    behaviour.rapid_click_bursts: behaviour.CLICK_BURSTS_SQL,
    behaviour.entry_exit_bounce_pages: behaviour.ENTRY_EXIT_PAGES_SQL,
    behaviour.page_transitions: behaviour.PAGE_TRANSITIONS_SQL,
    behaviour.top_page_paths: behaviour.TOP_PATHS_SQL,
    behaviour.page_dwell_time: behaviour.DWELL_TIMES_SQL,
    behaviour.frequent_page_sets: behaviour.FREQUENT_PAGE_SETS_SQL,
    behaviour.click_depth: behaviour.CLICK_DEPTH_SQL,
    behaviour.action_funnel: behaviour.ACTION_FUNNEL_SQL,
    behaviour.purchase_attribution: behaviour.PURCHASE_ATTRIBUTION_SQL,
    behaviour.multi_touch_attribution: behaviour.TOUCH_CREDITS_SQL,
    behaviour.cart_abandonment: behaviour.CART_OUTCOMES_SQL,
    behaviour.link_users_by_device: behaviour.LINKED_USERS_SQL,
    live.stream_window_counts: live.WINDOW_COUNTS_SQL,
    live.stream_closed_windows: live.CLOSED_WINDOWS_SQL,
    live.stream_route_late_events: live.ROUTED_EVENTS_SQL,
    live.stream_dedupe_events: live.FIRST_ARRIVALS_SQL,
    live.stream_sliding_top_pages: live.SLIDING_TOP_PAGES_SQL,
    live.stream_sessions: live.LIVE_SESSIONS_SQL,
    live.stream_user_totals: live.USER_TOTALS_SQL,
    live.stream_upsert_profiles: live.CURRENT_PROFILES_SQL,
    live.stream_enrich_clicks: live.ENRICHED_CLICKS_SQL,
    live.stream_view_click_join: live.VIEW_CLICK_PAIRS_SQL,
    live.stream_silence_alerts: live.INACTIVITY_GAPS_SQL,
}
