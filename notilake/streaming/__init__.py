"""Structured Streaming versions of the lake's jobs.

Every job reads its input as a file stream, keeps its progress in a
checkpoint under the session's checkpoint folder and writes to an
exactly-once sink (the file sink, or ``foreachBatch`` writes that a
replayed batch overwrites), so a restart after a stop neither loses nor
repeats rows.
"""
