"""Input table readers and output writers."""
