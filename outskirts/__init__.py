"""Detect outliers in large tables and logs with PySpark.

``functions`` builds column expressions, ``operators`` provides generic DataFrame transformations, ``sources``
reads and writes data, and ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""

__version__ = "0.1.0"
