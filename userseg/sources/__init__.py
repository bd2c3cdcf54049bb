"""Reading dump lines, parsing records, loading tables and writing results."""
