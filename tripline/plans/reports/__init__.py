"""Reports built directly on raw tables: revenue, rankings, distributions, demand and operations."""
