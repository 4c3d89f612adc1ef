"""Jobs: each reads the stored tables under a folder and runs one analysis end to end."""
