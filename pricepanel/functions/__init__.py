"""Column expressions for text, periods and prices. All of them run inside the JVM."""
