"""Bronze-to-Silver validation: quality rules, routing to validated or quarantine, and reports."""
