"""Reconcile two overlapping datasets of people, a JSON feed and a relational roster, on Spark."""

__version__ = "0.1.0"
