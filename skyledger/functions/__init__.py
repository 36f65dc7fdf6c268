"""Column expressions for clock times, dates, labels and means. All run natively in the JVM."""
