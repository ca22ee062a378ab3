"""Warehouse maintenance: small-file compaction, export retraction and storage cleanup."""
