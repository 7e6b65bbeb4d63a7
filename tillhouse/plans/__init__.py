"""End-to-end pipelines from source files to published tables."""
