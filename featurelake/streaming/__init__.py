"""Structured Streaming jobs over landing folders and the prediction topic."""
