"""Structured Streaming jobs: running aggregates over arriving files.

Each job reads a folder of Parquet files as a stream, applies the same
DataFrame logic as its batch counterpart, and keeps its progress and
aggregation state in a checkpoint folder, so a stopped job resumes where it
left off without counting a row twice.  Each micro-batch upserts the groups
it changed into the output table, rewriting only the key buckets it touches;
a replayed micro-batch writes the same rows again, so the table stays
correct and compact.
"""
