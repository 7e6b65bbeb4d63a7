"""Customer and sales analyses of the cleaned feed: segments, cohorts, trends and product mix."""
