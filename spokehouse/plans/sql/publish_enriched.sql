WITH earlier AS (
    SELECT * FROM ${enriched_usage} QUALIFY ${is_accepted}
),
repriced AS ${load_bikes},
later AS (
    WITH stored_bikes AS (FROM repriced)
    SELECT * FROM ${enriched_usage} QUALIFY ${is_accepted}
)
SELECT earlier.*, ${first_run} AS created_at, ${first_run} AS updated_at
FROM earlier ANTI JOIN later USING (date, station_id, bike_id)
UNION ALL
SELECT later.*, ${first_run}, ${second_run}
FROM later SEMI JOIN earlier USING (date, station_id, bike_id)
UNION ALL
SELECT later.*, ${second_run}, ${second_run}
FROM later ANTI JOIN earlier USING (date, station_id, bike_id)
