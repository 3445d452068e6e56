"""Structured Streaming jobs: landed pages, product fetches and change events as streams."""
