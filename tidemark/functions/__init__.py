"""Column expressions: calendar labels, parsing, shifts, differences and period bounds, all native Spark."""
