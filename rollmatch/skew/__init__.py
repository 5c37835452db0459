"""Skew-aware joins, group aggregates and window functions that stay parallel when one key dominates the data.

Adaptive query execution (AQE) splits a skewed partition only when both join inputs come directly from a shuffle. It
does not help with full outer joins, joins with an aggregate on one side, or windows, which are the operations that
make up a reconciliation. These utilities detect hot keys from a sample and process them separately. Sampling only
affects where rows are processed: results are exact regardless of which keys are detected.
"""
