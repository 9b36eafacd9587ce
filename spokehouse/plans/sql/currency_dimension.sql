SELECT
    currency_code,
    currency,
    country,
    min(run_time) OVER (PARTITION BY currency_code) AS created_at,
    run_time AS updated_at
FROM (
    SELECT *, if(date < DATE '2022-12-20', ${first_run}, ${second_run}) AS run_time
    FROM ${quote_lines}
)
QUALIFY row_number() OVER (
    PARTITION BY currency_code ORDER BY date DESC, fetch_id DESC, line_no DESC
) = 1
