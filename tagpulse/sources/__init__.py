"""Readers for stored tables, streams over them and raw feed messages."""
