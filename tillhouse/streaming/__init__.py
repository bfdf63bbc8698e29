"""Structured Streaming jobs that process sale lines as their files arrive.

Each `*_writer` function takes a stream of lines and a folder for its tables and checkpoint, and
returns a writer that is ready to start. A job restarted on the same folder resumes from its checkpoint
with exactly-once semantics. No job uses a watermark, so late data is never dropped.

The `stream_*` functions replay a stored raw table through a job and return its final table.
"""
