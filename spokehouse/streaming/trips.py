"""Tables derived from the trip stream: a deduplicated log, hourly counts and bike sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from spokehouse.functions.dates import add_minutes, hour_start
from spokehouse.operators.joins import broadcast_or_none
from spokehouse.operators.rows import add_totals, all_not_null, union_by_name
from spokehouse.operators.sessions import merge_sessions
from spokehouse.schemas import TRIPS, TableSpec
from spokehouse.sinks.table import BatchStats
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.streaming.job import (
    Landing,
    StreamJob,
    parquet_source,
    replay_snapshot_input,
)

LATENESS_THRESHOLD_HOURS = 24
SESSION_GAP_MINUTES = 30
MAX_BROADCAST_IDS = 1_000_000

TRIP_LOG = TRIPS.named("trip_log").minus("landed_at")
LATE_TRIPS = TRIPS.named("late_trips")
STATION_HOURS = TableSpec(
    "station_hours",
    {
        "station_id": "bigint",
        "hour_start": "timestamp",
        "n_trips": "bigint",
        "minutes": "bigint",
        "n_late": "bigint",
    },
    key=("station_id", "hour_start"),
    dated_by="hour_start",
)
BIKE_SESSIONS = TableSpec(
    "bike_sessions",
    {
        "bike_id": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "n_trips": "bigint",
        "minutes": "bigint",
    },
    key=("bike_id", "session_start"),
    dated_by="session_start",
)
# One row per partition of the sessions table: the time range it covers, in epoch microseconds.
SESSION_SPANS = TableSpec(
    "bike_sessions_spans", {"period": "string", "since": "bigint", "until": "bigint"}
)


def replay_trips(spark: SparkSession, data_dir: str) -> Landing:
    return replay_snapshot_input(spark, data_dir, TRIPS, "landed_at")


def prefilter_stored_by_batch_ids(
    stored: DataFrame, batch: DataFrame, batch_stats: BatchStats | None = None
) -> DataFrame:
    """Return a superset of the stored rows whose ``trip_id`` is in the batch, without a shuffle.

    Filtering on the id range lets the scan skip old files. If the batch's ids are few enough to
    broadcast, a semi join removes all other rows too. Passing ``batch_stats`` saves a batch scan.
    """
    if batch_stats:
        min_id = batch_stats.lowest
        max_id = batch_stats.highest
        n_rows = batch_stats.n_rows
    else:
        id_stats = batch.agg(F.min("trip_id"), F.max("trip_id"), count("*"))
        min_id, max_id, n_rows = id_stats.first()
    candidates = stored.filter(col("trip_id").between(min_id, max_id))
    if n_rows > MAX_BROADCAST_IDS:
        return candidates
    return candidates.join(broadcast(batch.select("trip_id")), "trip_id", "left_semi")


def split_unique_and_duplicate_trips(
    stored: DataFrame, batch: DataFrame, batch_stats: BatchStats | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return batch rows with a unique ``trip_id``, the other batch rows, and their stored matches.

    Only the last two need comparing, and only ids are shuffled to find them. If there are too many
    duplicate ids to broadcast, the whole batch is treated as potential duplicates.
    """
    stored = prefilter_stored_by_batch_ids(stored, batch, batch_stats)
    new_ids = batch.select("trip_id", lit(1).alias("new"))
    duplicate_ids = broadcast_or_none(
        union_by_name(new_ids, stored.select("trip_id"))
        .groupBy("trip_id")
        .agg(((count("*") > 1) & (count("new") > 0)).alias("is_resent"))
        .filter("is_resent")
        .select(col("trip_id").alias("resent_id"))
    )
    if duplicate_ids is None:
        return batch.limit(0), batch, stored
    is_duplicate = col("trip_id").eqNullSafe(col("resent_id"))
    duplicates = (
        rows.join(duplicate_ids, is_duplicate, "left_semi") for rows in (batch, stored)
    )
    return batch.join(duplicate_ids, is_duplicate, "left_anti"), *duplicates


def append_new_versions(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
    """Append versions not yet logged. Duplicates share the original's start time and partition."""
    trip_log = warehouse.table(TRIP_LOG).recovered()
    unique, duplicates, logged = split_unique_and_duplicate_trips(
        trip_log.read(trip_log.periods_of(batch)), batch
    )
    new_versions = (
        union_by_name(duplicates, logged.withColumn("is_logged", lit(True)))
        .groupBy(*TRIP_LOG.columns)
        .agg(count("is_logged").alias("n_logged"))
        .filter(col("n_logged") == 0)
    )
    if is_clustered := trip_log.is_arranged(batch):
        new_versions = trip_log.distribute(new_versions)
    trip_log.append(union_by_name(unique, new_versions), label, is_clustered)


TRIP_LOG_JOB = StreamJob(TRIP_LOG, parquet_source(TRIPS), append_new_versions)


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each trip version exactly once, regardless of how often or how late it is redelivered."""
    return TRIP_LOG_JOB.catch_up(
        Warehouse.scratch(spark), replay_trips(spark, data_dir)
    )


def build_station_hours_job(
    late_after_hours: int = LATENESS_THRESHOLD_HOURS,
) -> StreamJob:
    """Build a job that counts departures per station and hour, and stores late trips separately.

    A trip is late if it landed more than ``late_after_hours`` after its departure hour ended.
    Lateness is derived from the row rather than a watermark, so it does not depend on batching.
    """

    def process_batch(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
        hour = hour_start("start_time")
        is_late = col("landed_at") > add_minutes(hour, 60 * (1 + late_after_hours))
        departures = batch.filter(all_not_null("start_time", "start_station_id"))
        counts = departures.groupBy(
            col("start_station_id").alias("station_id"), hour.alias("hour_start")
        ).agg(
            count_if(~is_late).alias("n_trips"),
            zeroifnull(F.sum(when(~is_late, col("duration_minutes")))).alias("minutes"),
            count_if(is_late).alias("n_late"),
        )
        warehouse.table(LATE_TRIPS).append(departures.filter(is_late), label)
        warehouse.table(STATION_HOURS).fold_in(
            counts, lambda old, new: add_totals(old, new, STATION_HOURS.key), label
        )

    return StreamJob(STATION_HOURS, parquet_source(TRIPS), process_batch)


def stream_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and hour, tracking records over a day late separately."""
    return build_station_hours_job().catch_up(
        Warehouse.scratch(spark), replay_trips(spark, data_dir)
    )


def build_bike_sessions_job(gap_minutes: int = SESSION_GAP_MINUTES) -> StreamJob:
    """Build a job that sessionizes each bike's trips with an inactivity gap of ``gap_minutes``.

    Sessions are partitioned by start time, which may be long before a trip that extends them. An
    index table therefore tracks each partition's time range, so a batch reads only the partitions
    its trips could affect. In those, it merges the sessions of its own bikes and copies the rest.
    With too many bikes to broadcast, merging all sessions in them is cheaper than filtering first.
    """

    def sessionize(intervals: DataFrame) -> DataFrame:
        return merge_sessions(intervals, "bike_id", ["n_trips", "minutes"], gap_minutes)

    def process_batch(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
        table, index = (
            warehouse.table(s).recovered() for s in (BIKE_SESSIONS, SESSION_SPANS)
        )

        def compute_spans(
            sessions: DataFrame, padding_minutes: int, group_col: Column
        ) -> DataFrame:
            return sessions.groupBy(group_col).agg(
                unix_micros(
                    add_minutes(F.min("session_start"), -padding_minutes)
                ).alias("since"),
                unix_micros(add_minutes(F.max("session_end"), padding_minutes)).alias(
                    "until"
                ),
            )

        period = table.period_name().alias("period")
        new_intervals = _trips_to_intervals(batch)
        batch_spans = compute_spans(new_intervals, gap_minutes, period).collect()
        stored_spans = index.read().collect()
        pruned_periods = {
            stored.period
            for stored in stored_spans
            if all(
                stored.until < span.since or span.until < stored.since
                for span in batch_spans
            )
        }
        periods = {span.period for span in batch_spans} | (
            set(table.periods()) - pruned_periods
        )
        bike_spans = broadcast_or_none(
            compute_spans(new_intervals, gap_minutes, col("bike_id"))
        )
        overlaps_batch = (unix_micros("session_end") >= col("since")) & (
            unix_micros("session_start") <= col("until")
        )

        def merge_new_intervals(stored: DataFrame) -> DataFrame:
            if bike_spans is None:
                return sessionize(stored.unionByName(new_intervals))
            joined = stored.join(bike_spans, "bike_id", "left")
            affected = joined.filter(overlaps_batch).select(stored.columns)
            unaffected = joined.filter(~overlaps_batch.eqNullSafe(True)).select(
                stored.columns
            )
            return sessionize(affected.unionByName(new_intervals)).unionByName(
                unaffected
            )

        table.rewrite(periods, merge_new_intervals, label)
        unchanged = index.read().filter(~col("period").isin(periods))
        spans = unchanged.union(compute_spans(table.read(periods), 0, period))
        index.replace(spans.coalesce(1), label=label)

    source = parquet_source(TRIPS.only("bike_id", "start_time", "duration_minutes"))
    return StreamJob(BIKE_SESSIONS, source, process_batch)


def _trips_to_intervals(trips: DataFrame) -> DataFrame:
    minutes = greatest("duration_minutes", lit(0))
    return trips.filter(all_not_null("bike_id", "start_time")).select(
        "bike_id",
        col("start_time").alias("session_start"),
        add_minutes("start_time", minutes).alias("session_end"),
        lit(1).alias("n_trips"),
        minutes.alias("minutes"),
    )


def stream_bike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bike's trips into sessions, merging sessions when a late trip closes the gap."""
    return build_bike_sessions_job().catch_up(
        Warehouse.scratch(spark), replay_trips(spark, data_dir)
    )
