WITH objects AS (
    SELECT
        file_name,
        list(line_text ORDER BY line_no) AS lines,
        string_agg(line_text || chr(13) || chr(10), '' ORDER BY line_no) AS content
    FROM price_lines
    GROUP BY file_name
)
SELECT
    file_name,
    strlen(content) AS n_bytes,
    sha256(content) AS sha256,
    lines[1] AS header,
    len(list_filter(lines[2:], lambda line: line <> '')) AS n_rows
FROM objects
