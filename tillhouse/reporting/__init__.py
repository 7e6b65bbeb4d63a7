"""Dashboard metrics computed from the core star schema or the data mart."""
