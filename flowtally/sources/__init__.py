"""Readers and writers: tables, text, CSV and JSON files, message topics and keyed tables."""
