"""Structured Streaming jobs over arriving log files.

Every job reads a landing folder of JSON-lines log files as a file stream
and writes each micro-batch with ``foreachBatch`` into its own partition of
a catalog table, replacing that partition if the batch is replayed after a
failure.  With the stream's checkpoint (source offsets and operator state)
this stores every line exactly once across stops and restarts.
"""
