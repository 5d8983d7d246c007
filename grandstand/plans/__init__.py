"""Query plans that preserve parallelism under key skew."""
