WITH corrected AS ${load_rates},
earlier AS ${priced_days},
later AS (WITH stored_rates AS (FROM corrected) FROM ${priced_days}),
revised AS (
    SELECT date_trunc('month', date)
    FROM ((FROM earlier EXCEPT ALL FROM later) UNION ALL (FROM later EXCEPT ALL FROM earlier))
),
enriched AS (WITH stored_rates AS (FROM corrected) FROM ${enriched_usage})
SELECT *, if(date_trunc('month', date) IN (FROM revised), ${second_run}, ${first_run}) AS updated_at
FROM enriched
