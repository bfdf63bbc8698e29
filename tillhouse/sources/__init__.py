"""Table readers and writers. A location is a local path or any Hadoop-compatible URI."""
