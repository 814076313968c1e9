"""Preparing text corpora for model training: cleaning, deduplication, mixing and sharding.

Nothing else in ``sensilab`` imports this package, so it can be left out of a deployment."""
