"""Data sources and sinks: feeds, raw directories, datasets and stored tables."""
