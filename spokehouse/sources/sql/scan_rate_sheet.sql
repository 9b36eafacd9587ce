SELECT
    * EXCLUDE (quote) REPLACE (try_cast(amount AS DECIMAL(7, 0)) AS amount),
    try_cast(replace(quote, ',', '.') AS DECIMAL(10, 3)) AS rate_for_amount
FROM ${quote_lines}
