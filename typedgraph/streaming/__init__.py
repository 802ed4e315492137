"""Streaming jobs over landing edge-list and store-write files, with restart-safe sinks."""
