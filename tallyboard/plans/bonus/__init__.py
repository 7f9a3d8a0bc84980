"""Half-year bonus reports: project each metric to period end and assign a tier."""
