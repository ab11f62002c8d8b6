"""Structured Streaming jobs: a ticket message producer and the consumers of its topic.

Each job stores its checkpoint under ``out_dir`` and resumes from it when restarted with the same directory.
"""
