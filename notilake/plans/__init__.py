"""Query jobs.  Each takes a session and an input root and returns a DataFrame.

The input root holds the raw tables (see :mod:`notilake.sources.inputs`).
Jobs over the lake's tables define them from the raw inputs in the same
plan, so Catalyst prunes columns and pushes filters down to the scans.
"""
