"""Column expressions for timestamps, prices, file names and CSV fields. All run in the JVM."""
