"""Column-level functions. All run in the JVM except the Python UDF fallback in `literals`."""
