"""starmart: a Spark-native batch and streaming engine for listening analytics.

Raw JSON activity logs and a song catalog are loaded into typed staging
tables, matched into a song-play star schema (one fact, four dimensions)
and reported on, all with the DataFrame API so that Catalyst plans every
step and the work scales with the cluster.
"""

__version__ = "0.1.0"
