WITH picked AS (
    SELECT
        fetch_id,
        record_no,
        fields[list_position(header, 'name')] AS city,
        fields[list_position(header, 'datetime')] AS date,
        fields[list_position(header, 'temp')] AS temperature,
        fields[list_position(header, 'conditions')] AS conditions,
        fields[list_position(header, 'description')] AS description
    FROM ${csv_records}
    WHERE list_has_all(header, ['name', 'datetime', 'temp', 'conditions', 'description'])
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
        THEN try_cast(date AS DATE)
    END AS date,
    CASE WHEN regexp_full_match(temperature, '-?[0-9]+(\.[0-9]+)?')
        THEN try_cast(temperature AS DECIMAL(38, 9))
    END AS temperature
)
FROM picked
