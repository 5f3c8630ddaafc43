"""Docking stations: current state, history and reports."""
