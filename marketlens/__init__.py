"""Marketplace analytics on Spark.

Plain functions over Spark DataFrames that profile raw marketplace exports
(orders, items, payments, reviews, customers, products, sellers), build order
fact tables, report on sales, delivery and satisfaction, segment customers and
forecast many monthly revenue series at once.

Layout:

* ``sources``    typed, deduplicated access to the raw tables; CSV and JDBC I/O
* ``functions``  shared column expressions and exact distributed ranking
* ``operators``  the analytics, each a function from DataFrames to a DataFrame
* ``plans``      runnable jobs taking ``(spark, data_dir)``
* ``streaming``  incremental versions of the sales and status reports
"""

__version__ = "0.1.0"
