"""Domain-independent DataFrame operations: skew-tolerant joins, ranking and statistics."""
