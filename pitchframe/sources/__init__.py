"""Read input tables and write results on any file system that Spark supports."""
