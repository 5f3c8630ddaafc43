"""Cleaning and export jobs for online retail invoice lines."""
