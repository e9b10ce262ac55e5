"""Blocks, storage, exports and technical note for the consolidated report."""
