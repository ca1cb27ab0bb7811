"""Risk models: features, labels, splits, class balancing, training, evaluation and explanation."""

# All randomness is derived from this seed and the row ids, never from row order or partitioning.
SEED = 42
