"""Jobs that build tables and reports from paginated web API responses."""
