"""Shared query plan utilities: lineage truncation, hot key salting and scalable ordering."""
