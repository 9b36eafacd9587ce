WITH cells AS (
    FROM (SELECT date_trunc('month', landed_at)::DATE AS month, COLUMNS(*)::VARCHAR FROM trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (month))))
)
SELECT
    month,
    column_name,
    count(*) AS n_rows,
    count(*) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct
FROM cells
GROUP BY month, column_name
