"""Ingestion of workbooks from the drop folder into Bronze tables and the load ledger."""
