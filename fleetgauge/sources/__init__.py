"""I/O for input tables, append-only logs, versioned tables and scratch space."""
