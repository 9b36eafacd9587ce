WITH revised_bikes AS ${load_bikes},
revised_rates AS (
    SELECT date, currency_code, if(fetch_id IS NULL, old.rate, new.rate) AS rate
    FROM stored_rates AS old
    FULL JOIN ${latest_rates} AS new USING (date, currency_code)
),
revised_weather AS ${stream_upsert_weather},
enriched AS (
    WITH stored_bikes AS (FROM revised_bikes),
    stored_rates AS (FROM revised_rates),
    stored_weather AS (FROM revised_weather)
    FROM ${stream_enriched_usage}
)
SELECT * FROM enriched QUALIFY ${is_accepted}
