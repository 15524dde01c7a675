"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame, a target table and a checkpoint directory on shared storage. Micro-batch writes
are idempotent, so a stopped or failed job resumes from its checkpoint without data loss or duplicates. No job uses
a watermark, so late data is always processed.
"""
