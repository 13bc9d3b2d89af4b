"""Column expressions shared by the jobs (all JVM-side built-ins)."""
