"""Cross-row and cross-table checks for issues that row-level validation cannot detect."""
