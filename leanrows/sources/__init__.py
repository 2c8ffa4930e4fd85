"""Table readers, writers and data generators."""
