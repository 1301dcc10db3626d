"""Mapping from each query that has an exact result to its reference SQL."""

from moodline.plans import (
    audits,
    audits_sql,
    collection,
    collection_sql,
    dashboard,
    dashboard_sql,
    live,
    live_sql,
    networks,
    networks_sql,
    scoring,
    scoring_sql,
    series,
    series_sql,
    steps,
    steps_sql,
    topics,
    topics_sql,
    trends,
    trends_sql,
)

STATEMENTS = {
    collection.land_status_feed: collection_sql.LANDED_LINES,
    collection.stream_feed_intake: collection_sql.INTAKE_LOG,
    collection.top_trends: collection_sql.TOP_TRENDS,
    collection.flatten_statuses: collection_sql.FLAT_STATUSES,
    collection.track_keywords: collection_sql.TRACKED_STATUSES,
    collection.tag_first_match: collection_sql.FIRST_MATCHES,
    collection.tag_all_matches: collection_sql.ALL_MATCHES,
    collection.collect_posts: collection_sql.COLLECTED_POSTS,
    collection.limit_posts: collection_sql.FIRST_POSTS,
    collection.stream_current_trend_tags: collection_sql.CURRENT_TAGS,
    topics.parse_post_messages: topics_sql.PARSED_POSTS,
    topics.parse_scored_messages: topics_sql.PARSED_SCORES,
    topics.topic_tail: topics_sql.UNREAD_MESSAGES,
    topics.consumer_lag: topics_sql.CONSUMER_LAG,
    topics.topic_delivery_audit: topics_sql.DELIVERY_AUDIT,
    topics.stream_first_deliveries: topics_sql.FIRST_DELIVERIES,
    scoring.clean_text: scoring_sql.CLEAN_BODIES,
    scoring.score_sentiment: scoring_sql.STATUS_SCORES,
    scoring.score_long_documents: scoring_sql.DOCUMENT_SCORES,
    scoring.stream_score_posts: scoring_sql.PUBLISHED_SCORES,
    scoring.resume_scoring: scoring_sql.BACKLOG_SCORES,
    scoring.rescore_history: scoring_sql.RESCORED_POSTS,
    scoring.sentiment_drivers: scoring_sql.WORD_CONTRIBUTIONS,
    scoring.lexicon_gaps: scoring_sql.UNKNOWN_WORDS,
    scoring.score_agreement: scoring_sql.AGREEMENT,
    series.upsert_points: series_sql.STORED_POINTS,
    series.merge_into_points: series_sql.MERGED_POINTS,
    series.stream_load_points: series_sql.TOPIC_POINTS,
    series.resume_loading: series_sql.RESUMED_POINTS,
    series.feed_to_sentiment: series_sql.FEED_SENTIMENT,
    series.series_view: series_sql.LONG_FORM,
    series.downsample_points: series_sql.SUMMARY_TIERS,
    series.refresh_late_windows: series_sql.REFRESHED_MINUTES,
    dashboard.trend_sentiment: dashboard_sql.TREND_SENTIMENT,
    dashboard.engagement_count: dashboard_sql.ENGAGEMENT,
    dashboard.total_count: dashboard_sql.TOTALS,
    dashboard.score_histogram: dashboard_sql.HISTOGRAMS,
    dashboard.dashboard_refresh: dashboard_sql.ALL_PANELS,
    dashboard.explore_series: dashboard_sql.VIEW_SERIES,
    dashboard.half_minute_panels: dashboard_sql.HALF_MINUTE_SERIES,
    dashboard.smoothed_series: dashboard_sql.SMOOTHED_SERIES,
    live.stream_feed_to_panels: live_sql.FEED_PANELS,
    live.stream_lines_to_dashboard: live_sql.FEED_DASHBOARD,
    live.stream_moving_dashboard: live_sql.PAST_HOUR_DASHBOARD,
    live.stream_after_backfill: live_sql.BACKFILLED_PANELS,
    live.stream_live_panels: live_sql.MINUTE_PANEL,
    live.stream_live_histograms: live_sql.HISTOGRAM_PANEL,
    live.stream_sentiment_alerts: live_sql.ALERTS,
    live.stream_closed_windows: live_sql.CLOSED_MINUTES,
    live.stream_retweet_origins: live_sql.RETWEET_ORIGINS,
    trends.polarity_shares: trends_sql.POLARITY_SHARES,
    trends.engagement_bursts: trends_sql.BURSTS,
    trends.sentiment_turning_points: trends_sql.CHANGE_POINTS,
    trends.trend_lifecycle: trends_sql.LIFECYCLES,
    trends.top_five_spells: trends_sql.TRENDING_INTERVALS,
    trends.place_trend_sentiment: trends_sql.PLACE_SENTIMENT,
    trends.top_authors: trends_sql.TOP_AUTHORS,
    trends.audience_overlap: trends_sql.AUDIENCE_OVERLAP,
    trends.extreme_posts: trends_sql.EXTREME_POSTS,
    trends.related_hashtags: trends_sql.RELATED_HASHTAGS,
    trends.most_retweeted: trends_sql.MOST_RETWEETED,
    audits.collection_funnel: audits_sql.FUNNEL,
    audits.tag_source_audit: audits_sql.TAG_EVIDENCE,
    audits.trend_overlap: audits_sql.KEYWORD_OVERLAP,
    audits.overwrite_loss: audits_sql.OVERWRITE_LOSS,
    audits.late_arrival_profile: audits_sql.ARRIVAL_DELAYS,
    networks.conversation_groups: networks_sql.CONVERSATION_GROUPS,
    networks.hashtag_trend_distance: networks_sql.HASHTAG_DISTANCES,
    steps.source_status_feed: steps_sql.FEED_POSTS,
    steps.filter_language: steps_sql.ENGLISH_STATUSES,
    steps.resolve_full_text: steps_sql.FULL_TEXTS,
    steps.flag_retweet: steps_sql.RETWEET_FLAGS,
    steps.flatten_status: steps_sql.TAGGED_STATUSES,
    steps.sink_raw_topic: steps_sql.RAW_WIRE_FORMAT,
    steps.source_topic_stream: steps_sql.MESSAGE_SIZES,
    steps.decode_payload: steps_sql.MESSAGE_TEXTS,
    steps.parse_post_json: steps_sql.WRITTEN_FIELDS,
    steps.expand_struct: steps_sql.READABLE_POSTS,
    steps.normalize_timestamp: steps_sql.POSTING_TIMES,
    steps.strip_entities: steps_sql.STRIPPED_BODIES,
    steps.normalize_whitespace: steps_sql.NORMALIZED_BODIES,
    steps.source_scored_topic: steps_sql.READABLE_SCORES,
    steps.serialize_post_json: steps_sql.SCORED_WIRE_FORMAT,
    steps.sink_scored_topic: steps_sql.READABLE_SCORES,
    steps.filter_tagged: steps_sql.TAGGED_MESSAGES,
    steps.to_points: steps_sql.MESSAGE_POINTS,
    steps.cast_point_fields: steps_sql.NUMBER_FIELDS,
    steps.sink_point_table: series_sql.TOPIC_POINTS,
    steps.stream_resume: series_sql.TOPIC_POINTS,
    steps.source_point_table: steps_sql.STORED_PERIOD,
    steps.filter_time_range: steps_sql.PERIOD_POINTS,
    steps.filter_tags: steps_sql.TRACKED_POINTS,
    steps.select_field: steps_sql.SCORE_SERIES,
    steps.shape_result: steps_sql.TOTALS_PANEL,
}
