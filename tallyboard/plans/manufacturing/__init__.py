"""Manufacturing order claims, turnaround and remakes, from a manually maintained sheet."""
