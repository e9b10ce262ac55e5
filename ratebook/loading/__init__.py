"""Jobs that load source data into stored tables."""
