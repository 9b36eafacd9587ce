WITH rides AS (
    SELECT *, start_time + to_minutes(duration_minutes) AS end_time
    FROM ${dedup_trips}
    WHERE bike_id IS NOT NULL AND start_time IS NOT NULL AND duration_minutes > 0
)
SELECT
    trip_id,
    bike_id,
    start_time,
    (max({'end': end_time, 'id': trip_id}) OVER earlier).id AS earlier_trip_id,
    least(end_time, max(end_time) OVER earlier) AS overlap_end
FROM rides
WINDOW earlier AS (
    PARTITION BY bike_id ORDER BY start_time, trip_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY start_time < max(end_time) OVER earlier
