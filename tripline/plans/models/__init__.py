"""Trip duration models and document retrieval."""
