"""End-to-end jobs: each composes operators over the tables of one directory."""
