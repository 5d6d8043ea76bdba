"""Structured Streaming versions of the ingest jobs.

Each job reads a raw table as a stream (``stream_table``), keeps its result in
tables under an output folder and records progress in a checkpoint folder.
Stopping a job and starting it again with the same two folders resumes where
it stopped: Spark replays an unfinished micro-batch under the same batch id,
and every write made for a batch is keyed by that id, so a replay rewrites
rather than appends.
"""
