"""Readers for raw tables, CSV exports and folders of uploaded files."""
