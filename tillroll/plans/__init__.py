"""Reports, analytics, data-quality checks and models over the typed tables."""
