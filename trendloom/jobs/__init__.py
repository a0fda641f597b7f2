"""Batch jobs that write their results under an output path.

Every job is idempotent and incremental: rerunning it after a failure or with new input writes only the
missing results, without duplicates. Input that conflicts with stored data is rejected, never skipped.
"""
