"""Publishing, auditing and profiling spreadsheet tabs."""
