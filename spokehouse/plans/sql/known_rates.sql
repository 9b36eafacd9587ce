SELECT currency_code, date, max(rate) AS rate
FROM stored_rates
WHERE currency_code IS NOT NULL AND date IS NOT NULL AND rate IS NOT NULL
GROUP BY ALL
