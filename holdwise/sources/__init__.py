"""Readers, feed-payload parsers and table writers."""
