"""Incremental and streaming maintenance of curated quotes and monthly quotes."""
