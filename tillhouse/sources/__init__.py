"""I/O for input tables, CSV files, versioned outputs and scratch space."""
