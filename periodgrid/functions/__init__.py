"""Column expressions for keys, dates and amounts. All of them run inside the JVM."""
