"""Column expressions that are evaluated inside the JVM."""
