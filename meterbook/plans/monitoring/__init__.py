"""Monitoring payloads turned into tables."""
