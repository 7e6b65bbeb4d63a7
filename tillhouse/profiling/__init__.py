"""Data profiling: completeness, distributions and associations."""
