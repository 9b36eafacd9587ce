SELECT unnest(generate_series(DATE '2022-12-20', DATE '2023-02-03', INTERVAL 1 DAY))::DATE AS date
