"""Reports on store traffic, door flow and lookup service usage."""
