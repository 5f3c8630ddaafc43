"""Building blocks for Structured Streaming jobs: topics, codecs, windows, state and sinks."""
