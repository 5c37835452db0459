"""Models and clusterings learned from the source data and from clerical review labels."""
