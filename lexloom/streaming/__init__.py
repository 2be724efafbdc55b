"""Incremental file streaming jobs. Each call resumes from its checkpoint and processes newly arrived files."""
