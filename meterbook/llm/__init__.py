"""Preparing text for training language models: web archives, packing, filtering, near and
exact deduplication, language identification, secret scans and benchmark decontamination.

Every operator takes DataFrames and column names and reads only the columns it is told to
use, so extra columns never clash. ``queries`` applies each operator to whole tables.
"""
