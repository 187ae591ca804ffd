"""Readers for the sensor tables, landed files, text folders and message topics."""
