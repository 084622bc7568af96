"""Column expressions used by the cleaning and feature jobs (JVM-side, no UDFs)."""
