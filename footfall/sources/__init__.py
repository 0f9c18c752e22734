"""Readers and writers for text files, standard Parquet tables and persisted job results."""
