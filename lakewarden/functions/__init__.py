"""Column expressions. All run natively in the JVM and are independent of the session time zone."""
