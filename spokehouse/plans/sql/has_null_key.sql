date IS NULL OR station_id IS NULL OR bike_id IS NULL
