"""Read input tables and CSV exports, and write results, on any Hadoop-compatible file system."""
