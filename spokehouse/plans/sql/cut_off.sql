TIMESTAMPTZ '2023-02-01 00:00:00+00'
