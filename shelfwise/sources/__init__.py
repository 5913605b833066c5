"""Reading tables and raw files, and publishing results."""
