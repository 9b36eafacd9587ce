SELECT * FROM ${daily_usage}
