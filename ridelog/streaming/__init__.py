"""Structured Streaming versions of the writes and reports, using file sources.

Late requests must always be processed, so no watermark is set. Job state is kept in store
tables and committed atomically with the job's output.
"""
