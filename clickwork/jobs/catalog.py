"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from clickwork.jobs import clicks, custom, lateness, payments, users, windows
from clickwork.streaming import exact
from clickwork.streaming import jobs as streams

JOBS = {
    # ingestion, loading and sinks
    "click_events_load": clicks.click_events_load,
    "click_log_ingest": clicks.click_log_ingest,
    "click_reject_summary": clicks.click_reject_summary,
    "click_text_sink": clicks.click_text_sink,
    "click_queue_sink": clicks.click_queue_sink,
    "queue_replay_audit": clicks.queue_replay_audit,
    "payment_feeds_load": payments.payment_feeds_load,
    "union_click_streams": clicks.union_click_streams,
    # row transforms and routing
    "project_fields": clicks.project_fields,
    "filter_user": clicks.filter_user,
    "flat_map_fields": clicks.flat_map_fields,
    "conditional_emit": clicks.conditional_emit,
    "split_user_routes": clicks.split_user_routes,
    "route_hourly_counts": clicks.route_hourly_counts,
    "connect_numbers": clicks.connect_numbers,
    # windows and rankings
    "tumbling_window_assign": windows.tumbling_window_assign,
    "sliding_window_assign": windows.sliding_window_assign,
    "url_view_count": windows.url_view_count,
    "window_user_count": windows.window_user_count,
    "window_uv": windows.window_uv,
    "window_uv_buffered": windows.window_uv_buffered,
    "window_pv_per_uv": windows.window_pv_per_uv,
    "window_mean_time": windows.window_mean_time,
    "sliding_url_count": windows.sliding_url_count,
    "window_url_histogram": windows.window_url_histogram,
    "hourly_pv_uv": windows.hourly_pv_uv,
    "top_urls": windows.top_urls,
    "top_urls_all_window": windows.top_urls_all_window,
    "top_urls_report": windows.top_urls_report,
    "daily_top_urls": windows.daily_top_urls,
    "top_urls_approx": windows.top_urls_approx,
    "window_uv_approx": windows.window_uv_approx,
    # per-user metrics and sharding
    "user_click_count": users.user_click_count,
    "latest_per_user": users.latest_per_user,
    "latest_per_user_running": users.latest_per_user_running,
    "running_user_count": users.running_user_count,
    "most_active_user": users.most_active_user,
    "most_active_user_running": users.most_active_user_running,
    "user_activity_summary": users.user_activity_summary,
    "user_sessions": users.user_sessions,
    "page_transitions": users.page_transitions,
    "shard_by_key": users.shard_by_key,
    "shard_random": users.shard_random,
    "shard_round_robin": users.shard_round_robin,
    "shard_replicate": users.shard_replicate,
    "shard_single": users.shard_single,
    # watermarks, late data and timers
    "assign_event_time": lateness.assign_event_time,
    "watermark_audit": lateness.watermark_audit,
    "union_watermark": lateness.union_watermark,
    "late_window_updates": lateness.late_window_updates,
    "late_side_output": lateness.late_side_output,
    "late_url_final_counts": lateness.late_url_final_counts,
    "lateness_profile": lateness.lateness_profile,
    "lateness_quantiles": lateness.lateness_quantiles,
    "event_time_timers": lateness.event_time_timers,
    "processing_time_timers": lateness.processing_time_timers,
    # payments
    "reconcile_matched": payments.reconcile_matched,
    "reconcile_unmatched": payments.reconcile_unmatched,
    "reconcile_outcomes": payments.reconcile_outcomes,
    "reconcile_stateful": payments.reconcile_stateful,
    "reconcile_daily_summary": payments.reconcile_daily_summary,
    "missing_payment_followup": payments.missing_payment_followup,
    "duplicate_payment_report": payments.duplicate_payment_report,
    "gateway_status_audit": payments.gateway_status_audit,
    # streams
    "stream_url_view_count": streams.stream_url_view_count,
    "stream_top_urls": streams.stream_top_urls,
    "stream_window_uv": streams.stream_window_uv,
    "stream_user_click_count": streams.stream_user_click_count,
    "stream_late_url_counts": streams.stream_late_url_counts,
    "stream_late_window_updates": exact.stream_late_window_updates,
    "stream_reconcile": streams.stream_reconcile,
    "stream_reconcile_stateful": exact.stream_reconcile_stateful,
    "stream_custom_aggregate": exact.stream_custom_aggregate,
    "stream_split_routes": streams.stream_split_routes,
    "queue_click_ingest": streams.queue_click_ingest,
    "queue_page_view_feed": streams.queue_page_view_feed,
    "latest_user_upsert": streams.latest_user_upsert,
    "stream_event_time_timers": streams.stream_event_time_timers,
    # caller-supplied logic
    "custom_map": custom.custom_map,
    "custom_flat_map": custom.custom_flat_map,
    "partition_map": custom.partition_map,
    "custom_reduce": custom.custom_reduce,
    "custom_aggregate": custom.custom_aggregate,
    "custom_window": custom.custom_window,
    "custom_keyed_process": custom.custom_keyed_process,
    "custom_co_process": custom.custom_co_process,
}
