SELECT
    date,
    currency_code,
    if(fetch_id IS NULL, old.rate, new.rate) AS rate,
    coalesce(created_at, ${first_run}) AS created_at,
    if(fetch_id IS NULL, updated_at, ${first_run}) AS updated_at
FROM stored_rates AS old
FULL JOIN ${staged_rates} AS new USING (date, currency_code)
