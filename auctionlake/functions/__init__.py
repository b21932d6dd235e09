"""Column expressions for cleaning listing values. All run inside the JVM."""
