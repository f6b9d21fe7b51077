"""Batch write procedures.

Each takes `Tables` and a DataFrame of requests and returns `Changes` equivalent to applying the
requests one at a time in `seq` order, with an outcome for every request.
"""
