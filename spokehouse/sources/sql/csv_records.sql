-- One row per data record of each weather document, with its fields and its document's header.
WITH documents AS (
    SELECT fetch_id, place, list_filter(
        list_transform(
            regexp_extract_all(
                body, '(?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*(?:\n|$)'
            ),
            lambda line: regexp_replace(line, '\r?\n$', '')
        ),
        lambda line: line <> ''
    ) AS lines
    FROM weather_docs
),
records AS (
    SELECT fetch_id, place, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
    FROM documents
),
split AS (
    SELECT fetch_id, place, record_no, list_transform(
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda cell: nullif(CASE WHEN starts_with(cell, '"')
            THEN replace(regexp_replace(cell, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
            ELSE cell
        END, '')
    ) AS fields
    FROM records
)
SELECT split.*, heads.fields AS header
FROM split
JOIN split AS heads ON heads.fetch_id = split.fetch_id AND heads.record_no = 0
WHERE split.record_no > 0
