"""Domain-agnostic DataFrame utilities that preserve parallelism under key skew."""
