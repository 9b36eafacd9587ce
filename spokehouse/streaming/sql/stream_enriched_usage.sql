WITH winners AS ${dedup_trips},
stored_usage AS (WITH trips AS (FROM winners) FROM ${daily_usage})
SELECT * FROM ${enriched_usage}
