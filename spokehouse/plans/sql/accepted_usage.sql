SELECT *, true AS staged FROM ${daily_usage} QUALIFY ${is_accepted}
