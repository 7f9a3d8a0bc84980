"""Short codes for locations."""
