"""A single stream over all four inputs that updates the published dimensions and curated table.

The inputs share one query so that each table has a single writer.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from spokehouse.functions.dates import start_of_day
from spokehouse.operators.days import rows_per_day, estimate_day_sizes
from spokehouse.operators.dedup import keep_latest_per_key, split_duplicate_keys
from spokehouse.operators.joins import broadcast_or_none
from spokehouse.operators.rows import has_hot_key, union_by_name
from spokehouse.operators.upsert import merge_rows, upsert, with_matching_row
from spokehouse.plans.enrichment import ENRICHED, Dimensions, enrich
from spokehouse.plans.loads import working_copy
from spokehouse.plans.republish import periods_with_bikes
from spokehouse.schemas import (
    ARRIVAL_COLUMNS,
    BIKES,
    PRICE_LINES,
    RATE_SHEETS,
    RATES,
    STATIONS,
    TRIPS,
    USAGE_ENRICHED,
    WEATHER,
    WEATHER_DOCS,
    TableSpec,
)
from spokehouse.session import (
    checkpoint,
    checkpoint_and_measure,
    checkpoint_partitioned,
    run_concurrently,
    new_work_folder,
)
from spokehouse.settings import CITY, CURRENCY, CUT_OFF, UsageRules
from spokehouse.sinks.table import COMPRESSION, BatchStats, ParquetTable
from spokehouse.sinks.warehouse import Warehouse
from spokehouse.sources.price_lists import LIST_ORDER, latest_prices
from spokehouse.sources.rate_sheets import latest_rates
from spokehouse.sources.snapshot import read_input
from spokehouse.sources.weather import latest_weather
from spokehouse.streaming.dimensions import LIVE_BIKES, LIVE_RATES, LIVE_WEATHER
from spokehouse.streaming.job import Landing, StreamJob, land_rows, parquet_source
from spokehouse.streaming.usage import CorrectedUsage


@dataclass(frozen=True)
class Dimension:
    """A published dimension table, its source, and a state table of the latest record per key."""

    published: TableSpec
    source: TableSpec
    winning: TableSpec
    winners: Callable[[DataFrame], DataFrame]
    version: Sequence[str]

    def revise(
        self, warehouse: Warehouse, rows: DataFrame, now: datetime, label: str
    ) -> DataFrame:
        """Upsert the latest known record for each key in ``rows``, and return those keys."""
        key = list(self.published.key)
        state_spec = self.winning.named(f"{self.published.name}_sources").plus(
            last_named_in="string"
        )
        state_table = warehouse.table(state_spec)
        latest = self.winning.conform(self.winners(rows))
        if self.published.key_date:
            updates, counts = checkpoint_and_measure(
                latest, rows_per_day(self.published.key_date)
            )
        else:
            updates, counts = checkpoint(latest), []
        periods = state_table.periods_of(updates)
        day_counts = dict(counts)
        labelled_updates = updates.withColumn("last_named_in", lit(label))

        def merge(stored: DataFrame) -> DataFrame:
            merge_options = {"version": self.version, "always": ["last_named_in"]}
            return merge_rows(
                stored, labelled_updates, key, **merge_options, source_days=day_counts
            )

        state_table.rewrite(periods, merge, label, arranged=True)
        current = state_table.read(periods).filter(col("last_named_in") == label)
        upsert_current = partial(
            upsert, source=current, key=key, now=now, source_days=day_counts
        )
        warehouse.table(self.published).rewrite(
            periods, upsert_current, label, arranged=True
        )
        return updates


def _latest_prices_with_id(lines: DataFrame) -> DataFrame:
    return latest_prices(lines).filter(col("bike_id").isNotNull())


DIMENSIONS = (
    Dimension(BIKES, PRICE_LINES, LIVE_BIKES, _latest_prices_with_id, LIST_ORDER),
    Dimension(RATES, RATE_SHEETS, LIVE_RATES, latest_rates, ["fetch_id"]),
    Dimension(WEATHER, WEATHER_DOCS, LIVE_WEATHER, latest_weather, ["fetch_id"]),
)


def all_inputs(
    reader: DataStreamReader,
    folder: str,
    files_per_batch: Mapping[TableSpec, int] | None = None,
) -> DataFrame:
    """Stream the Parquet files in each input's subfolder as a struct column named after the input.

    ``files_per_batch`` overrides the reader's ``maxFilesPerTrigger`` for each input.
    """

    def read_stream(spec: TableSpec) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": files_per_batch[spec]} if files_per_batch else {}
        )
        rows = parquet_source(spec)(reader.options(**options), f"{folder}/{spec.name}")
        return rows.select(lit(spec.name).alias("input"), struct("*").alias(spec.name))

    return union_by_name(*map(read_stream, ARRIVAL_COLUMNS))


def _split_batch_by_input(
    batch: DataFrame, versions: ParquetTable
) -> tuple[dict[str, DataFrame], BatchStats]:
    """Return a DataFrame for each input present in the batch, and statistics covering its trips.

    Every scan of a batch reads all four inputs, regardless of filters. A single pass therefore
    checkpoints the three small inputs and collects the trip statistics.
    """
    input_metrics = Observation()
    id_metrics = Observation()
    with_ids = batch.withColumn("trip_id", col(f"{TRIPS.name}.trip_id")).drop(
        TRIPS.name
    )
    observed = versions.observing(with_ids, "trip_id", id_metrics)
    observed = observed.observe(input_metrics, collect_set("input").alias("names"))
    small_inputs = observed.filter(col("input") != TRIPS.name).drop("trip_id")
    checkpointed = checkpoint_partitioned(small_inputs, "input", COMPRESSION)

    def select_input(name: str) -> DataFrame:
        rows = batch if name == TRIPS.name else checkpointed
        return rows.filter(col("input") == name).select(f"{name}.*")

    return {
        name: select_input(name) for name in input_metrics.get["names"]
    }, BatchStats(**id_metrics.get)


def _revised_days(
    revised: Dimensions, table: ParquetTable
) -> tuple[list[int], list[str]]:
    """Return the epoch days with a revised rate or temperature, and their table partitions."""
    days = union_by_name(revised.daily_rates, revised.daily_weather)
    metrics = Observation()
    periods = table.periods_of(
        days.observe(metrics, collect_set(unix_date("date")).alias("days"))
    )
    return metrics.get["days"], periods


def _make_stale_marker(
    revised_bikes: DataFrame, epoch_days: list[int], in_rebuilt_period: Column
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that sets ``is_stale`` for at least rebuilt periods and revised days or bikes."""
    bikes = broadcast_or_none(revised_bikes.select(col("bike_id").alias("revised_id")))

    def mark_stale(rows: DataFrame) -> DataFrame:
        if bikes is None:
            return rows.withColumn("is_stale", lit(True))
        revised_id = col("revised_id")
        is_revised = unix_date("date").isin(epoch_days) | revised_id.isNotNull()
        joined = rows.join(bikes, col("bike_id") == revised_id, "left")
        return joined.select(
            *rows.columns, (in_rebuilt_period | is_revised).alias("is_stale")
        )

    return mark_stale


def _replace_stale_rows(
    rows: DataFrame, day_counts: Mapping[int, int], stored: DataFrame, now: datetime
) -> DataFrame:
    """Replace stale stored rows with ``rows`` (which have complete keys), range-partitioned by key.

    Existing keys keep ``created_at``, and unchanged rows keep both audit timestamps.
    ``day_counts`` holds the number of incoming rows per day.
    """
    is_new, old = col("_is_new"), col("_partner")
    order_cols = ["updated_at", "created_at", *ENRICHED.columns]
    skew_candidates, day_sizes = estimate_day_sizes(stored, ENRICHED.key, day_counts)
    if has_hot_key(skew_candidates, ENRICHED.key):
        stored = keep_latest_per_key(stored, ENRICHED.key, order_cols)
        day_sizes = None
    defaults = {"created_at": lit(now), "updated_at": lit(now), "is_stale": lit(False)}
    old_values = struct([old[name].alias(name) for name in ENRICHED.columns])
    is_unchanged = is_new & (old_values == struct(*ENRICHED.columns))
    audit_cols = {
        name: coalesce(when(keep_old, old[name]), col(name))
        for name, keep_old in (("created_at", is_new), ("updated_at", is_unchanged))
    }
    paired = with_matching_row(
        stored, rows.withColumns(defaults), ENRICHED.key, order_cols, day_sizes
    )
    return paired.filter(~col("is_stale")).withColumns(audit_cols)


def rejected_rows(warehouse: Warehouse) -> ParquetTable:
    """Return the table of rows currently excluded from the curated table for duplicate keys."""
    return warehouse.table(ENRICHED.named("usage_enriched_rejects"))


def curated_job(
    stations: DataFrame,
    rules: UsageRules = UsageRules(),
    currency: str = CURRENCY,
    city: str = CITY,
) -> StreamJob:
    """Build a job that upserts bikes, rates and weather, and republishes the affected partitions.

    A batch affects the partitions of its trips, rates and temperatures, plus any with usage of a
    bike in its price lines. Outside the trip partitions, only usage for the revised days and bikes
    is re-enriched. The stream takes ownership of the curated table: regardless of what was
    published before, it then holds exactly the enriched usage of the trips the stream has seen.
    """
    usage = CorrectedUsage(USAGE_ENRICHED.name, stations, rules)

    def process_batch(warehouse: Warehouse, batch: DataFrame, label: str) -> None:
        now = datetime.now(timezone.utc)
        totals = usage.totals(warehouse)
        inputs, batch_stats = _split_batch_by_input(batch, usage.versions(warehouse))

        def upsert_dimension(dimension: Dimension) -> DataFrame:
            if dimension.source.name not in inputs:
                return dimension.winning.empty(warehouse.spark)
            return dimension.revise(
                warehouse, inputs[dimension.source.name], now, label
            )

        revised = Dimensions(
            *run_concurrently(warehouse.spark, upsert_dimension, DIMENSIONS),
            currency,
            city,
        )
        usage_update = nullcontext([])
        if TRIPS.name in inputs:
            usage_update = usage.adding(
                warehouse, inputs[TRIPS.name], label, batch_stats
            )
        with usage_update as trip_periods:
            curated = warehouse.table(USAGE_ENRICHED).recovered()
            rebuilt_periods = {
                *trip_periods,
                *set(curated.periods()).difference(totals.periods()),
            }
            epoch_days, revised_periods = _revised_days(revised, totals)
            periods = {*rebuilt_periods, *revised_periods}
            periods.update(periods_with_bikes(totals, revised.bikes, besides=periods))
            mark_stale = _make_stale_marker(
                revised.bikes, epoch_days, curated.period_name().isin(rebuilt_periods)
            )
            stale = mark_stale(usage.read(warehouse, periods)).filter("is_stale")
            dimensions = Dimensions.of_warehouse(warehouse, currency, city)
            enriched, day_counts = checkpoint_and_measure(
                enrich(stale, dimensions), rows_per_day("date")
            )
            accepted, duplicates = split_duplicate_keys(enriched, ENRICHED.key)

            def merge_rejects(stored: DataFrame) -> DataFrame:
                return union_by_name(
                    mark_stale(stored).filter(~col("is_stale")), duplicates
                )

            def merge_curated(stored: DataFrame) -> DataFrame:
                return _replace_stale_rows(
                    accepted, dict(day_counts), mark_stale(stored), now
                )

            rejected_rows(warehouse).rewrite(periods, merge_rejects, label)
            curated.rewrite(periods, merge_curated, label, arranged=True)

    return StreamJob(USAGE_ENRICHED, all_inputs, process_batch)


def stream_repriced_usage(
    spark: SparkSession, data_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Update the curated table as prices, rates and weather arrive, even after their trips."""
    warehouse = working_copy(spark, data_dir, [BIKES, RATES, WEATHER])
    job = curated_job(read_input(spark, data_dir, STATIONS))
    inputs = {spec: read_input(spark, data_dir, spec) for spec in ARRIVAL_COLUMNS}
    landing = Landing(new_work_folder(spark, "landing"))

    def land_input(
        spec: TableSpec, late: bool, n_batches: int
    ) -> tuple[TableSpec, int]:
        is_late = lit(spec is not TRIPS) & (
            col(ARRIVAL_COLUMNS[spec]) >= start_of_day(cut_off)
        )
        rows = inputs[spec].filter(is_late == late)
        folder = f"{landing.folder}/{spec.name}"
        land_rows(rows, folder, ARRIVAL_COLUMNS[spec], n_batches)
        return spec, Landing.in_batches(spark, folder, n_batches).files_per_batch

    # Stop the stream after all trips, then restart it for the late-arriving dimension data.
    for late, n_batches in ((False, 2), (True, 1)):
        file_limits = dict(
            run_concurrently(
                spark, partial(land_input, late=late, n_batches=n_batches), inputs
            )
        )
        rate_limited_job = replace(
            job, source=partial(all_inputs, files_per_batch=file_limits)
        )
        curated = rate_limited_job.catch_up(warehouse, landing)
    return ENRICHED.conform(curated)
