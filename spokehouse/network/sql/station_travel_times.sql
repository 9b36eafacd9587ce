WITH RECURSIVE rides AS (
    SELECT start_station_id AS here, ${end_station} AS there, duration_minutes
    FROM trips
    WHERE here <> there AND duration_minutes > 0
),
routes AS (
    SELECT here, there, quantile_disc(duration_minutes, 0.5) AS usual FROM rides GROUP BY ALL
),
origin AS (SELECT here FROM rides GROUP BY here ORDER BY count(*) DESC, here LIMIT 1),
reached (station_id, minutes) USING KEY (station_id) AS (
    SELECT here, 0::BIGINT FROM origin
    UNION ALL
    SELECT there, min(reached.minutes + usual)
    FROM reached
    JOIN routes ON here = reached.station_id
    LEFT JOIN recurring.reached AS best ON best.station_id = there
    WHERE best.minutes IS NULL OR reached.minutes + usual < best.minutes
    GROUP BY there
)
SELECT station_id, (FROM origin) AS origin_id, minutes FROM reached
