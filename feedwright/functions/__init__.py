"""Column expressions that take column names or nested field paths and run entirely in the JVM (no Python UDFs)."""
