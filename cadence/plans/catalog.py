"""Every job by name, each a function of (spark, source_root) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cadence.streaming import jobs as streaming
from cadence.streaming import sessions
from cadence.plans import analytics, approximate, audience, audits, facts, loading, marketing, marts, profiling, quality, reach, returning, staging

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # cleaning
    "stg_artists": staging.stg_artists,
    "stg_tracks": staging.stg_tracks,
    "stg_stream_events": staging.stg_stream_events,
    "streams_overage_handling": staging.streams_overage_handling,
    "campaigns_observation_status": staging.campaigns_observation_status,
    # data tests on the staged views
    "check_not_null": quality.check_not_null,
    "check_unique": quality.check_unique,
    "check_accepted_values": quality.check_accepted_values,
    "check_relationships": quality.check_relationships,
    "check_positive_duration": quality.check_positive_duration,
    "check_suite": quality.check_suite,
    # profiling
    "artists_key_profile": profiling.artists_key_profile,
    "artists_completeness": profiling.artists_completeness,
    "artists_by_status": profiling.artists_by_status,
    "artists_by_genre": profiling.artists_by_genre,
    "tracks_key_profile": profiling.tracks_key_profile,
    "tracks_completeness": profiling.tracks_completeness,
    "tracks_orphan_artists": profiling.tracks_orphan_artists,
    "tracks_duration_range": profiling.tracks_duration_range,
    "streams_completeness": profiling.streams_completeness,
    "streams_by_platform": profiling.streams_by_platform,
    "streams_by_source": profiling.streams_by_source,
    "streams_by_device": profiling.streams_by_device,
    "streams_orphan_tracks": profiling.streams_orphan_tracks,
    "streams_range_audit": profiling.streams_range_audit,
    "streams_overage_profile": profiling.streams_overage_profile,
    "engagements_completeness": profiling.engagements_completeness,
    "engagements_by_type": profiling.engagements_by_type,
    "engagements_orphan_tracks": profiling.engagements_orphan_tracks,
    "engagements_release_audit": profiling.engagements_release_audit,
    "engagements_without_prior_stream": profiling.engagements_without_prior_stream,
    "engagements_without_prior_stream_detail": profiling.engagements_without_prior_stream_detail,
    "engagements_duplicates": profiling.engagements_duplicates,
    "campaigns_completeness": profiling.campaigns_completeness,
    "campaigns_by_channel": profiling.campaigns_by_channel,
    "campaigns_orphan_artists": profiling.campaigns_orphan_artists,
    "campaigns_spend_audit": profiling.campaigns_spend_audit,
    "campaigns_past_cutoff": profiling.campaigns_past_cutoff,
    "campaigns_overlaps": profiling.campaigns_overlaps,
    # analytics
    "listener_engagement_depth": analytics.listener_engagement_depth,
    "artist_engagement_rates": analytics.artist_engagement_rates,
    "artist_play_summary": analytics.artist_play_summary,
    "track_play_summary": analytics.track_play_summary,
    "artist_monthly_growth": analytics.artist_monthly_growth,
    "artist_monthly_new_listeners": analytics.artist_monthly_new_listeners,
    "artist_listener_retention": analytics.artist_listener_retention,
    "daily_active_listeners": analytics.daily_active_listeners,
    "listener_first_play": analytics.listener_first_play,
    "top_tracks_per_artist": analytics.top_tracks_per_artist,
    "track_completion_profile": analytics.track_completion_profile,
    "artist_catalog_summary": analytics.artist_catalog_summary,
    "artist_genre_group_counts": analytics.artist_genre_group_counts,
    "streams_dimension_cube": analytics.streams_dimension_cube,
    # marketing
    "campaign_lift": marketing.campaign_lift,
    "campaign_cost_per_new_listener": marketing.campaign_cost_per_new_listener,
    "campaign_halo": marketing.campaign_halo,
    "campaign_spend_by_channel_month": marketing.campaign_spend_by_channel_month,
    "campaign_overlap_clusters": marketing.campaign_overlap_clusters,
    "campaigns_invalid_detail": marketing.campaigns_invalid_detail,
    # audits
    "category_variant_audit": audits.category_variant_audit,
    "source_column_profile": audits.source_column_profile,
    "streams_duplicate_ids": audits.streams_duplicate_ids,
    "stream_events_distinct": audits.stream_events_distinct,
    "engagements_dedup": audits.engagements_dedup,
    "streams_before_release_detail": audits.streams_before_release_detail,
    # approximate
    "daily_active_listeners_approx": approximate.daily_active_listeners_approx,
    "track_listeners_approx": approximate.track_listeners_approx,
    "ms_played_quantiles_approx": approximate.ms_played_quantiles_approx,
    "top_tracks_approx": approximate.top_tracks_approx,
    # loading and storing
    "staging_table_materialize": loading.staging_table_materialize,
    "source_schema_check": loading.source_schema_check,
    # streaming
    "stg_stream_events_stream": streaming.stg_stream_events_stream,
    "streams_hourly_platform_stream": streaming.streams_hourly_platform_stream,
    "engagements_without_prior_stream_stream": streaming.engagements_without_prior_stream_stream,
    "stream_events_dedup_stream": streaming.stream_events_dedup_stream,
    "listening_sessions_stream": sessions.listening_sessions_stream,
    # play facts
    "play_facts_build": facts.play_facts_build,
    "engagement_play_attribution": facts.engagement_play_attribution,
    "concurrent_plays_audit": facts.concurrent_plays_audit,
    "artist_audience_overlap": reach.artist_audience_overlap,
    "release_debut_performance": reach.release_debut_performance,
    "channel_fan_cost": reach.channel_fan_cost,
    # marts
    "growth_quality_mart": marts.growth_quality_mart,
    # audience
    "artist_source_mix": audience.artist_source_mix,
    "artist_fan_tiers": audience.artist_fan_tiers,
    "artist_engagement_monthly": audience.artist_engagement_monthly,
    "track_skip_rate": audience.track_skip_rate,
    "listener_reactivation": audience.listener_reactivation,
    "artist_growth_drivers": audience.artist_growth_drivers,
    "new_listener_return_model": returning.new_listener_return_model,
}
