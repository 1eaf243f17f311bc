"""Team ratings and head-to-head forecasts on Apache Spark.

``operators`` and ``ml`` provide DataFrame transformations and model training. ``plans`` applies them to a
directory of tables and is the best place to start reading.
"""

__version__ = "0.1.0"
