"""Column expressions and SQL functions, all evaluated natively in the JVM."""
