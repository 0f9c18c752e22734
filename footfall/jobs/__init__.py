"""Jobs that persist output: reports, tables and trained models.

Each job either fails if its output path exists or adds a new version to a table. No job
overwrites or deletes existing data.
"""
