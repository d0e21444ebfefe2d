"""Stored report tables and their exports."""
