"""Operators Spark has no single call for, built from DataFrame operations:
repeatable row ids, a balanced ordered scan within groups, two-round top-k,
constraint checks and lineage-cutting writes."""
