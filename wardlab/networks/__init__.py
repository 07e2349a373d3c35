"""Neural network classifiers with per-partition training and inference."""
