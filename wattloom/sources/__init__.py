"""I/O for stored tables, export files, documents and working directories."""
