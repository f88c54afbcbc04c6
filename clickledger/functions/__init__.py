"""Column expressions: access-log parsing and key patterns (all JVM-side built-ins)."""
