WITH sheets AS (
    SELECT *, string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM rate_sheets
),
numbered AS (
    SELECT
        fetch_id,
        request_date,
        left(lines[1], 10) AS banner,
        generate_subscripts(lines, 1) AS line_no,
        string_split(unnest(lines), '|') AS parts
    FROM sheets
)
SELECT
    fetch_id,
    line_no,
    request_date AS date,
    CASE WHEN regexp_full_match(banner, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') AND banner NOT LIKE '%0000'
        THEN try_strptime(banner, '%d.%m.%Y')::DATE
    END AS sheet_date,
    nullif(parts[1], '') AS country,
    nullif(parts[2], '') AS currency,
    CASE WHEN regexp_full_match(parts[3], '[0-9]+') THEN parts[3] END AS amount,
    parts[4] AS currency_code,
    CASE WHEN regexp_full_match(parts[5], '[0-9]+(,[0-9]+)?') THEN parts[5] END AS quote
FROM numbered
WHERE line_no > 2 AND len(parts) = 5 AND parts[4] <> ''
