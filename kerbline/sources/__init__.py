"""Table readers, writers and file system utilities."""
