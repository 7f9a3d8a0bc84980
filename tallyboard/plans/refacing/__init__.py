"""Refacing: jobs that replace the doors and drawers of existing cabinets."""
