"""DataFrame operators: profiling, labels, splits, features, duplicates, training."""
