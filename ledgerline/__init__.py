"""Spark jobs for retail order files: intake checks, cleaning with a quality
account, enrichment into a partitioned curated zone, sales summaries and
reports, in batch or as upload notifications stream in."""

__version__ = "0.1.0"
