"""Registry of snapshot jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from spokehouse.models.demand import forecast_station_demand
from spokehouse.models.rides import predict_round_trip, predict_trip_minutes
from spokehouse.models.station_types import cluster_station_profiles
from spokehouse.network.flows import (
    approx_busy_routes,
    station_flows,
    station_imbalance,
)
from spokehouse.network.stations import (
    station_catchments,
    station_communities,
    station_rank,
    station_travel_times,
)
from spokehouse.plans.backfill import backfill_enriched
from spokehouse.plans.catch_up import fetch_live_feeds
from spokehouse.plans.currencies import currency_dimension
from spokehouse.plans.enrichment import (
    enriched_usage,
    enriched_usage_asof,
    publish_enriched,
)
from spokehouse.plans.exports import sort_enriched, sort_usage
from spokehouse.plans.fetching import fetch_and_refresh
from spokehouse.plans.gap_filling import fill_rate_calendar, fill_weather_gaps
from spokehouse.plans.incremental import incremental_usage
from spokehouse.plans.loads import (
    load_bikes,
    load_rates,
    load_signed_price_lists,
    load_usage,
    load_weather,
)
from spokehouse.plans.maintenance import (
    compact_usage,
    create_model_tables,
    purge_obsolete_usage,
)
from spokehouse.plans.price_history import (
    bike_change_feed,
    bike_price_history,
    usage_at_listed_price,
)
from spokehouse.plans.refresh import full_refresh, hourly_rerun, resume_refresh
from spokehouse.plans.refresh_new import incremental_refresh
from spokehouse.plans.republish import incremental_enriched
from spokehouse.plans.statements import scan_sql
from spokehouse.plans.trips import dedup_trips
from spokehouse.plans.usage import daily_usage
from spokehouse.quality.audits import (
    audit_keys,
    enrichment_gaps,
    load_row_counts,
    usage_inflation,
    usage_reconciliation,
)
from spokehouse.quality.feeds import usage_on_stale_rates, weather_revisions
from spokehouse.quality.lineage import preview_loads, trace_curated_rows
from spokehouse.quality.prices import (
    impute_bike_prices,
    load_bikes_validated,
    price_conflicts,
    repair_delimited_rows,
    unmatched_bike_ids,
)
from spokehouse.quality.trips import (
    approx_trip_profile,
    late_arrival_profile,
    overlapping_rides,
    station_name_history,
    trip_filter_funnel,
    validate_trips,
)
from spokehouse.reports.fleet import (
    bike_cost_per_minute,
    daily_fleet_value,
    maker_usage_rollup,
)
from spokehouse.reports.rides import (
    approx_active_bikes,
    approx_duration_quantiles,
    bike_relocations,
    peak_concurrent_rides,
    usage_split_at_midnight,
)
from spokehouse.reports.usage import (
    station_rolling_usage,
    top_bikes_per_station,
    usage_anomalies,
)
from spokehouse.reports.weather import temperature_response, usage_by_temperature
from spokehouse.sources.landing import scan_daily_feed, scan_range_feed
from spokehouse.sources.price_lists import preview_head, scan_multi_delimiter
from spokehouse.sources.rate_sheets import scan_rate_sheet
from spokehouse.sources.weather import scan_quoted_csv, union_batches
from spokehouse.streaming.curated import stream_repriced_usage
from spokehouse.streaming.dimensions import (
    stream_upsert_bikes,
    stream_upsert_rates,
    stream_upsert_weather,
)
from spokehouse.streaming.trips import (
    stream_bike_sessions,
    stream_dedup_trips,
    stream_station_hours,
)
from spokehouse.streaming.usage import stream_daily_usage, stream_enriched_usage

__all__ = sorted(name for name, value in globals().items() if callable(value))
