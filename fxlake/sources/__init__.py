"""Readers and writers: input tables, the raw landing zone, staged tables."""
