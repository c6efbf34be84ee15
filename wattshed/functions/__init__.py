"""Column expressions. All are built-in Spark expressions, so they run entirely in the JVM."""
