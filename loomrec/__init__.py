"""loomrec: a Spark-native rating recommender.

It parses raw comma-separated rating and feature feeds, keeps current ratings and feature
tables, computes rating aggregates and feature similarities, and scores user-item requests by
user-based collaborative filtering (CF), item-based CF and ALS matrix factorisation. Every job
is a DataFrame plan that Spark partitions, shuffles and optimises; nothing is gathered on the
Spark driver.
"""

__version__ = "0.1.0"
