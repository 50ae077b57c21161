"""Data sources, sinks and the shared working directory."""
