"""Stop and search reports by demographics, location, time and outcome."""
