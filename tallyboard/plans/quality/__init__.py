"""Data quality checks on the inputs, to catch silently incorrect or empty KPIs."""
