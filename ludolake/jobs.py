"""Registry of jobs by name. Each job takes (spark, data_dir) and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ludolake.history.backfill import backfill_curated_history
from ludolake.history.changes import (
    catalog_as_of,
    language_support_changes,
    snapshot_change_feed,
)
from ludolake.history.current import upsert_current_games
from ludolake.history.star import load_star_schema
from ludolake.history.store import compact_snapshot_history
from ludolake.history.versions import scd2_game_history, scd2_incremental_merge
from ludolake.models.forecast import online_player_forecast
from ludolake.models.genre import genre_from_tags
from ludolake.models.owners import owners_estimate_model
from ludolake.models.segments import game_segments
from ludolake.plans.convert import read_literal_landing, recover_lost_records
from ludolake.plans.curate import curate_landing, describe_curation, preview_curated
from ludolake.plans.daily import daily_catalog_run
from ludolake.plans.evolve import evolve_warehouse_schema
from ludolake.plans.extract import (
    extract_details,
    extract_listing,
    select_detail_ids,
    union_api_records,
)
from ludolake.plans.load import reload_warehouse
from ludolake.plans.rehearse import fetch_with_retries, resumable_fetch
from ludolake.plans.resume import resume_stopped_run
from ludolake.quality.fetches import (
    reconcile_listing_details,
    retry_worklist,
    run_record_counts,
)
from ludolake.quality.gate import gated_publish, quarantine_bad_records
from ludolake.quality.landing import infer_landing_schema, landing_loss_audit
from ludolake.quality.profile import audit_sample, column_profile
from ludolake.quality.snapshots import (
    duplicate_key_audit,
    run_arrival_curve,
    run_drift_check,
    snapshot_gaps,
)
from ludolake.quality.validation import (
    check_column_widths,
    quality_report,
    run_rule_suites,
    validate_warehouse,
)
from ludolake.reports.dashboard import (
    approx_active_counts,
    approx_player_quantiles,
    dashboard_cube,
)
from ludolake.reports.languages import (
    language_bridge,
    language_coverage,
    unknown_language_names,
)
from ludolake.reports.owners import (
    owner_bucket_transitions,
    owner_spikes,
    owners_summary,
    publisher_league,
)
from ludolake.reports.players import (
    online_player_anomalies,
    online_player_trend,
    top_games_by_genre,
)
from ludolake.reports.pricing import (
    discount_campaigns,
    discount_player_uplift,
    price_distribution,
)
from ludolake.reports.studios import studio_families
from ludolake.reports.votes import daily_vote_flow
from ludolake.reviews.approval import review_approval_by_discount, review_waves
from ludolake.reviews.aspects import review_aspect_agreement, review_aspect_opinions
from ludolake.reviews.sentiment import review_sentiment_model
from ludolake.reviews.terms import review_key_terms
from ludolake.reviews.topics import review_topics
from ludolake.streaming.games import stream_game_state, stream_price_alerts
from ludolake.streaming.landing import stream_curate_landing
from ludolake.streaming.matching import stream_listing_detail_match
from ludolake.streaming.monitors import stream_fetch_health, stream_quality_monitor
from ludolake.streaming.reviews import stream_review_scores
from ludolake.tags.columns import (
    attach_tag_strings,
    flatten_tags_wide,
    list_wide_tags,
    tag_column_names,
)
from ludolake.tags.usage import (
    frequent_tag_sets,
    similar_games,
    tag_cooccurrence,
    tag_popularity,
    top_tags_per_game,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        daily_catalog_run,
        extract_listing,
        select_detail_ids,
        extract_details,
        union_api_records,
        curate_landing,
        preview_curated,
        describe_curation,
        read_literal_landing,
        recover_lost_records,
        reload_warehouse,
        resume_stopped_run,
        fetch_with_retries,
        resumable_fetch,
        evolve_warehouse_schema,
        validate_warehouse,
        run_rule_suites,
        quality_report,
        check_column_widths,
        gated_publish,
        quarantine_bad_records,
        column_profile,
        audit_sample,
        run_record_counts,
        retry_worklist,
        reconcile_listing_details,
        infer_landing_schema,
        landing_loss_audit,
        duplicate_key_audit,
        run_drift_check,
        snapshot_gaps,
        run_arrival_curve,
        backfill_curated_history,
        upsert_current_games,
        scd2_game_history,
        scd2_incremental_merge,
        snapshot_change_feed,
        language_support_changes,
        catalog_as_of,
        load_star_schema,
        compact_snapshot_history,
        language_coverage,
        language_bridge,
        unknown_language_names,
        owners_summary,
        owner_spikes,
        owner_bucket_transitions,
        publisher_league,
        online_player_trend,
        online_player_anomalies,
        top_games_by_genre,
        discount_campaigns,
        discount_player_uplift,
        price_distribution,
        dashboard_cube,
        approx_active_counts,
        approx_player_quantiles,
        studio_families,
        daily_vote_flow,
        tag_column_names,
        flatten_tags_wide,
        list_wide_tags,
        attach_tag_strings,
        top_tags_per_game,
        tag_popularity,
        tag_cooccurrence,
        frequent_tag_sets,
        similar_games,
        review_key_terms,
        review_approval_by_discount,
        review_waves,
        review_sentiment_model,
        review_topics,
        review_aspect_opinions,
        review_aspect_agreement,
        owners_estimate_model,
        genre_from_tags,
        online_player_forecast,
        game_segments,
        stream_curate_landing,
        stream_game_state,
        stream_price_alerts,
        stream_quality_monitor,
        stream_fetch_health,
        stream_listing_detail_match,
        stream_review_scores,
    )
}
