"""Models learned from the readings: profiles, indices, clusters, forecasts and scores."""
