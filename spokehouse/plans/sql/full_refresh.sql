WITH bikes AS ${load_bikes},
rates AS ${load_rates},
weather AS ${load_weather},
usage AS ${load_usage},
enriched AS (
    WITH stored_bikes AS (FROM bikes),
    stored_rates AS (FROM rates),
    stored_weather AS (FROM weather),
    stored_usage AS (FROM usage)
    FROM ${enriched_usage}
)
SELECT *, ${first_run} AS created_at, ${first_run} AS updated_at
FROM enriched
QUALIFY ${is_accepted}
