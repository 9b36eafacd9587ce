SELECT from_station_id, to_station_id, n_trips, (sum(n_trips) OVER ())::BIGINT AS n_total
FROM ${station_flows}
QUALIFY n_trips >= 0.002 * n_total
