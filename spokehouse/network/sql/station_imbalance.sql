WITH rides AS (
    SELECT *, ${end_station} AS destination
    FROM ${dedup_trips}
    WHERE start_time IS NOT NULL AND start_station_id <> destination
),
departures AS (
    SELECT start_station_id AS station_id, start_time::DATE AS date, count(*) AS n_out
    FROM rides
    GROUP BY ALL
),
arrivals AS (
    SELECT
        destination AS station_id,
        (start_time + to_minutes(greatest(duration_minutes, 0)))::DATE AS date,
        count(*) AS n_in
    FROM rides
    GROUP BY ALL
)
SELECT
    station_id,
    date,
    coalesce(n_out, 0) AS n_departures,
    coalesce(n_in, 0) AS n_arrivals,
    n_arrivals - n_departures AS gain,
    (sum(gain) OVER (PARTITION BY station_id ORDER BY date))::BIGINT AS gain_to_date
FROM departures
FULL JOIN arrivals USING (station_id, date)
