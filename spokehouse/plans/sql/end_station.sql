-- An expression: a trip's end station as an integer.
CASE WHEN regexp_full_match(end_station_id, ' *[+-]?[0-9]+ *')
    THEN try_cast(trim(end_station_id) AS BIGINT)
END
