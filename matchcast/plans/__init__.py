"""Predefined queries and jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write files take an ``output_dir``, which defaults to a new directory under the cluster's
shared directory. Jobs that train tree models take the number of trees as ``trees``.
"""
