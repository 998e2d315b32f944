"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads a landing folder as a stream (files are picked up in arrival
order), keeps its progress in a checkpoint so a restarted job resumes where it
stopped, and writes through an exactly-once sink: Spark's file sink for
appended rows, or a keyed table written per micro-batch for updated results.
"""
