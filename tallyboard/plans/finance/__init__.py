"""Financial reports based on each location's monthly P&L."""
