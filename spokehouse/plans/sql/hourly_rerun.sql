-- The second run matches what the first one stamped, but inserts rows with a null key once more.
-- Usage that is inserted again has no bike, so it adds nothing to the curated table.
WITH counts AS (
    SELECT
        table_name,
        count(*) FILTER (stamped AND null_key) AS n_inserted,
        count(*) FILTER (stamped AND NOT null_key) AS n_updated,
        count(*) FILTER (NOT stamped OR null_key) AS n_untouched
    FROM ${refreshed_rows}
    GROUP BY table_name
)
SELECT table_name, n_inserted + n_updated + n_untouched AS n_rows, * EXCLUDE (table_name)
FROM counts
