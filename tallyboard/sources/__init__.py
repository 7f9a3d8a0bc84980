"""Read input tables and feeds, and persist results."""
