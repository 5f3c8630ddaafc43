"""The trip warehouse: staging tables, the trip fact table, dimensions, revenue reports and data tests."""
