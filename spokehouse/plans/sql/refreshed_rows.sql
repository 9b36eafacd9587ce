-- Each row of the five tables after one refresh: if it was stamped, and if its key has a null.
WITH stamps (table_name, updated_at, null_key) AS (
    SELECT 'bikes', updated_at, bike_id IS NULL FROM ${load_bikes}
    UNION ALL
    SELECT 'rates', updated_at, date IS NULL OR currency_code IS NULL FROM ${load_rates}
    UNION ALL
    SELECT 'weather', updated_at, date IS NULL OR city IS NULL FROM ${load_weather}
    UNION ALL
    SELECT 'usage', updated_at, ${has_null_key} FROM ${load_usage}
    UNION ALL
    SELECT 'usage_enriched', updated_at, ${has_null_key} FROM ${full_refresh}
)
SELECT table_name, updated_at = ${first_run} AS stamped, null_key
FROM (SELECT unnest(['bikes', 'rates', 'weather', 'usage', 'usage_enriched']) AS table_name)
LEFT JOIN stamps USING (table_name)
