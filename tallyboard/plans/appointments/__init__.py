"""Design appointment and designer reports."""
