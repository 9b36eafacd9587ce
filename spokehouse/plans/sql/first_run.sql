TIMESTAMPTZ '2024-03-05 02:00:00+00'
