"""Readers and writers: directories, CSV uploads, monthly files, API pages, tables and databases."""
