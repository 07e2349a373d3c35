"""Query plan helpers that keep work distributed: checkpoints, row numbering, ranking, salted joins and tree aggregation."""
