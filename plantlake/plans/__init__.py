"""Batch jobs. Each reads the previous job's stored output and is safe to rerun if interrupted."""
