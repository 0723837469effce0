"""DataFrame operators: validation, features, splits, metrics, curves, drift, explanation, training."""
