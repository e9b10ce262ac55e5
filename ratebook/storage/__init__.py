"""Storage for job outputs. Nothing in this package overwrites or deletes a file."""
