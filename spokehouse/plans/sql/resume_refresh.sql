SELECT
    table_name,
    count(stamped) AS n_rows,
    count(*) FILTER (stamped AND table_name NOT LIKE 'usage%') AS n_before_stop,
    count(*) FILTER (stamped AND table_name LIKE 'usage%') AS n_after_restart
FROM ${refreshed_rows}
GROUP BY table_name
