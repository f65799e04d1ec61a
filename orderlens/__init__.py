"""orderlens: Spark jobs for restaurant loyalty and food-delivery analytics.

The package turns raw operational tables (text sentinels, comma-separated id
lists, numbers with units, repeated rows) into typed tables and computes the
business figures on top of them: customer spend and favourites, behaviour
around joining the loyalty programme, reward points, order volumes, courier
performance, ingredient usage and revenue.

Layout:

* ``sources``   declared schemas, batch and stream readers, table writers
* ``functions`` column expressions (text cleaning, exact rounding, formats)
* ``operators`` DataFrame -> DataFrame building blocks and business queries
* ``plans``     jobs of (spark, dataset_root) that read tables and run operators
* ``streaming`` Structured Streaming jobs that keep tables current
"""

__version__ = "0.2.0"
