-- An expression: price_eur times rate in whole crowns, worked out in 128-bit integers.
SELECT (
    (price // 100000000000000 * per_unit + price % 100000000000000 * per_unit // 100000000000000
        + 5000000000000) // 10000000000000 * sign(price_eur) * sign(rate)
)::DECIMAL(38, 9)
FROM (
    SELECT
        replace(abs(price_eur)::VARCHAR, '.', '')::HUGEINT AS price,
        replace(abs(rate)::VARCHAR, '.', '')::HUGEINT AS per_unit
)
