WITH enriched AS (FROM ${enriched_usage} LIMIT 0),
currencies AS (SELECT '' AS currency_code, '' AS currency, '' AS country LIMIT 0),
filled AS (
    SELECT 'bikes' AS table_name, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM stored_bikes) ON *)
    UNION ALL
    SELECT 'rates', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM stored_rates) ON *)
    UNION ALL
    SELECT 'weather', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM stored_weather) ON *)
    UNION ALL
    SELECT 'usage', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM stored_usage) ON *)
    UNION ALL
    SELECT 'currencies', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM currencies) ON *)
    UNION ALL
    SELECT 'usage_enriched', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM enriched) ON *)
    UNION ALL
    SELECT table_name, unnest(['created_at', 'updated_at']), 0
    FROM (SELECT unnest(['currencies', 'usage_enriched']) AS table_name)
)
SELECT
    table_name,
    name AS column_name,
    CASE
        WHEN name IN ('created_at', 'updated_at') THEN 'timestamp'
        WHEN name IN ('station_id', 'minutes_in_use') THEN 'bigint'
        WHEN name IN ('temperature', 'bike_price_czk') THEN 'decimal(38,9)'
        WHEN name = 'price_eur' THEN 'decimal(31,14)'
        WHEN name = 'rate' THEN 'decimal(16,13)'
        WHEN name = 'date' THEN 'date'
        ELSE 'string'
    END AS data_type,
    value AS n_filled
FROM filled
