"""Readers and writers for input tables, CSV exports, provider responses, topic messages and stored tables."""
