"""Readers for the crawler feed tables, the raw JSON files and the file listing."""
