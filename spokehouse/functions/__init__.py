"""Column expressions that run in the JVM and are independent of session time zone and ANSI mode."""
