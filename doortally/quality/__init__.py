"""Data quality checks and repairs for sensors, deliveries and the feed."""
