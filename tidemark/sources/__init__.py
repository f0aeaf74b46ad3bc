"""Readers and parsers for the raw feeds: behaviour log, amount feeds, text lines,
action dimension and geocoding replies."""
