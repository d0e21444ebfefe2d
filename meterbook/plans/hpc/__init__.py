"""HPC job accounting reports."""
