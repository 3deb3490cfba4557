"""Preparing text for training language models: cleaning, duplicate and
benchmark removal, scoring, tokenising, packing and sharding of documents.

Every operator takes and returns DataFrames; ``jobs`` runs each one over a
folder of tables."""
