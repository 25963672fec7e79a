"""Spark jobs for sentiment analytics on shop reviews.

``plans`` and ``streaming`` contain the jobs. They are built from ``operators`` (DataFrame
transformations), ``functions`` (Column expressions) and ``sources`` (tables, files and stores).
"""

__version__ = "0.1.0"
