"""Readers for stored tables and delimited export files, and the shared storage root."""
