"""Readers for landed and stored tables, and the HTTP listing source."""
