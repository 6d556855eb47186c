"""Coverage analyses based on policy effective dates, which the core fact tables ignore."""
