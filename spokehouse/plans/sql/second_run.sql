TIMESTAMPTZ '2024-03-05 03:00:00+00'
