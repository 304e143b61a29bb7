"""Structured Streaming jobs: the incremental versions of the batch jobs.

Every job reads a folder of arriving Parquet files with a declared schema,
keeps its progress in a checkpoint folder, and writes to a sink that is safe
to replay, so a stopped job resumes where it left off without losing or
duplicating rows.
"""
