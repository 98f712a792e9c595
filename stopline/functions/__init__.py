"""Native Column expressions that run in the JVM without a Python worker."""
