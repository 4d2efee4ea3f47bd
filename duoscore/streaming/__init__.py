"""Structured Streaming jobs over the re-scrape feed.

The feed lands as Parquet files in a folder. Each job keeps its state in
Spark's state store under a checkpoint folder, so a stopped job resumes where it
left off, and writes every micro-batch to its own folder named after the batch
id, so a replayed batch rewrites the same folder instead of adding rows twice.
"""
