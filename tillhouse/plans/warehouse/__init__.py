"""The star schema: its sixteen tables, the job that writes them and their catalog definitions."""
