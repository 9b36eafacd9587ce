SELECT
    fetch_id,
    record_no,
    fields[list_position(header, 'name')] AS name,
    fields[list_position(header, 'datetime')] AS datetime,
    fields[list_position(header, 'temp')] AS temp,
    fields[list_position(header, 'tempmax')] AS tempmax,
    fields[list_position(header, 'tempmin')] AS tempmin,
    fields[list_position(header, 'humidity')] AS humidity,
    fields[list_position(header, 'precip')] AS precip,
    fields[list_position(header, 'windspeed')] AS windspeed
FROM ${csv_records}
WHERE list_has_all(header, ['name', 'datetime'])
