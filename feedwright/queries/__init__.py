"""Queries over an input directory. Each function takes ``(spark, data_dir)`` and returns a DataFrame.

Some are reports. The others dry-run a job or stream against a temporary target and return its published
output, previewing the changes to the stored tables without modifying any real target.
"""
