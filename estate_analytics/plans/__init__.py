"""Business logic, organized into one package per domain.

In each package, ``jobs`` contains the entry points, which take a SparkSession and a directory of raw tables. The
other modules contain DataFrame transformations. A transformation that reuses an intermediate result, or needs its
actual size, materializes it in the shared workspace and therefore triggers Spark jobs before it returns.
"""
