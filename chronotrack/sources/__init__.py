"""Storage: file-system helpers, the landing writer, staging and the dimension store."""
