"""Jobs: each takes a source folder (and options) and returns a DataFrame."""
