"""Column expressions. All run in the JVM except Unicode normalization, which is a pandas UDF."""
