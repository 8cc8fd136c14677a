"""Data sources and sinks: schemas, readers, JSON codecs and stored tables."""
