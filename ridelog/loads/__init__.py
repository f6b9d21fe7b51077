"""Bulk loads: insert statements, seed data, staged sessions and raw files.

Unlike a procedure call, an insert never truncates text and enforces only the table constraints.
"""
