"""Reusable DataFrame-in, DataFrame-out operators: tokens, frequencies, ranking, pairs, matrices, topics, statistics."""
