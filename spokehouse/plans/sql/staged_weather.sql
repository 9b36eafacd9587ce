SELECT * FROM ${latest_weather} WHERE date IN ${feed_days}
