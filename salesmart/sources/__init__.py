"""Readers and writers at the edges: landed copies, landing CSV text, JDBC, stored tables."""
