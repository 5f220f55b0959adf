"""Restartable Structured Streaming jobs over the visit feed and the document exports."""
