"""Jobs that train models on historical processes, using all rows and fixed seeds."""
