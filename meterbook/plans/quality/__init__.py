"""Checks on the source extracts."""
