"""Declared schemas, file extract and load, and partner-line parsing."""
