"""Reconciliation steps implemented as DataFrame transformations.

Functions that take both sources take the feed first. No function takes a storage path: the few that maintain a stored
table receive that table as an argument.
"""
