"""Column expressions: rounding, labels, changes, dates and statistics. All of them run inside the JVM."""
