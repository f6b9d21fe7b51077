"""Synthetic inputs and unoptimized reference implementations for validating the jobs."""
