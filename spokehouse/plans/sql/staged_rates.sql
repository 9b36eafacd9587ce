SELECT * FROM ${latest_rates} WHERE date IN ${feed_days}
