"""Column expressions used inside the jobs (all JVM-side built-ins)."""
