SELECT * FROM ${daily_usage} QUALIFY NOT ${is_accepted}
