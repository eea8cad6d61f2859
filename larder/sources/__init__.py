"""Table readers and the delimited text format used for export and import."""
