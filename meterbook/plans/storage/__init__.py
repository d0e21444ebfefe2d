"""Storage allocation, use and headroom reports."""
