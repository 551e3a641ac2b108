"""Structured Streaming jobs over landed copies that arrive one load run at a time."""
