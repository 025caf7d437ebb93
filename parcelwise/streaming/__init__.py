"""Structured Streaming versions of the extract, the error monitors and scoring.

No query uses a watermark, since late sales and scores must always be counted. Each query checkpoints its
progress and has an idempotent sink, so a restart neither loses nor duplicates data.
"""
