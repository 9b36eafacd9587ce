-- The rate is the fraction top / bottom, rounded half to even at the decimals that its size allows.
WITH fractions AS (
    SELECT
        date,
        currency_code,
        fetch_id,
        try_cast(replace(quote, ',', '') AS HUGEINT) AS top,
        nullif(try_cast(amount || repeat('0', length(split_part(quote, ',', 2))) AS HUGEINT), 0)
            AS bottom
    FROM ${quote_lines}
    QUALIFY row_number() OVER (
        PARTITION BY date, currency_code ORDER BY fetch_id DESC, line_no DESC
    ) = 1
),
scaled AS (
    SELECT
        *,
        CASE WHEN top // bottom < 1000 THEN top * 10000000000000 END AS dividend,
        ('1' || repeat('0', length((dividend // bottom)::VARCHAR) - 10))::HUGEINT AS unit,
        dividend // (bottom * unit) AS units,
        2 * (dividend % (bottom * unit)) - bottom * unit AS past_half
    FROM fractions
)
SELECT
    date,
    currency_code,
    try_cast(
        ((units + (past_half + units % 2 > 0)::INTEGER) * unit)::DECIMAL(20, 0) * 0.0000000000001
        AS DECIMAL(16, 13)
    ) AS rate,
    fetch_id
FROM scaled
