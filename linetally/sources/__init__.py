"""Readers for landed tables and text folders, and text writers (sinks)."""
