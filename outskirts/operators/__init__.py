"""Generic DataFrame transformations: profiling, outlier detection and their building blocks.

Operators that take ``by`` group by those columns and process each group independently, in one job.
"""
