"""DuckDB reference queries for the model jobs that can be expressed in SQL."""

SCORE_TRIP_DURATIONS = """
SELECT vendorid, lpep_pickup_datetime, pulocationid, dolocationid, trip_distance,
       trip_distance * 5 AS predicted_duration
FROM green_trips
"""
