"""stridekit: e-commerce analytics for a direct-to-consumer store, built on Spark.

The library turns the store's raw feeds (site behaviour, order status exports,
order lines, customers, promotions, advertising, platform sales and stock) into
the tables behind four studies -- store operations, customer reactivation,
advertising return and product range -- plus a three-level KPI dashboard.

Layout:

* ``sources``   -- fixed table schemas, readers, JDBC reader and writers.
* ``functions`` -- reusable column expressions (normalisation, calendar rules,
  scoring, statistics).
* ``operators`` -- ``DataFrame -> DataFrame`` business operators per subject.
* ``plans``     -- jobs of ``(spark, root)`` that read the feeds under ``root``
  and run one operator or a whole study; ``plans.catalog()`` lists them.
* ``streaming`` -- Structured Streaming jobs over the same feeds.
"""

__version__ = "0.1.0"
