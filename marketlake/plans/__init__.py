"""End-to-end batch jobs and their sinks."""
