"""Data sources: input tables, the paginated API, the response landing zone and source health checks."""
