"""Structured Streaming jobs: archive and registry files processed as they arrive.

Sources are folders that receive Parquet files; each job keeps its progress and state in a
checkpoint folder, so a stopped job resumes without losing or repeating input.
"""
