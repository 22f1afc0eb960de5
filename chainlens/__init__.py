"""chainlens: block timing and operator liveness analytics on Spark.

Turns landed block dumps of a consensus chain and its domain chain into
partitioned block_times and offline_operators tables, and reports on block-time
distributions, cross-chain coverage and latency, and missed bundle production.
"""
