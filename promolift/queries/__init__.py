"""Predefined queries over a directory of campaign tables.

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Each query writes its
intermediate results to a new scratch directory, so queries are isolated from one another.
"""
