WITH labelled AS (
    SELECT
        *,
        status IN ('ok', 'repaired') AS sound,
        count(*) FILTER (NOT sound) OVER (PARTITION BY bike_id) AS n_rejected
    FROM ${repair_delimited_rows}
)
SELECT DISTINCT ON (bike_id) bike_id, manufacturer, price_eur, file_name, line_no, n_rejected
FROM labelled
WHERE sound AND bike_id IS NOT NULL
ORDER BY bike_id, file_name DESC, line_no DESC
