"""Reading operational tables, staging extracts and publishing results."""
