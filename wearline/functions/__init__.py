"""Column expressions. All run inside the JVM and none depends on the session time zone."""
