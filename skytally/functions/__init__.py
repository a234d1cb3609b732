"""Column expressions for time, JSON and geometry. All of them run in the JVM."""
