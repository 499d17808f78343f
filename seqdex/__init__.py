"""seqdex: index and search ordered pitch sequences with Spark.

Raw pitch rows arrive in monthly batches.  The library folds the pitches of
each at-bat into one fingerprinted row, keeps those rows in a season
partitioned Parquet index (full builds, upserts, a streaming landing path),
and answers "which at-bats between two dates had exactly this sequence of
pitch types and outcomes?" for one request or for a whole table of them.

Everything is expressed with DataFrame operations so Catalyst can prune,
push down and plan the shuffles.
"""

__version__ = "0.1.0"
