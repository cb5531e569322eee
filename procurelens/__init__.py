"""Purchasing and inventory analytics on Spark.

The package turns five raw purchasing tables (purchase-order lines, vendor
invoices, the price list and two stock snapshots) into spend and stock
reports, cleaned and labelled modelling tables, freight-cost and
invoice-risk models, their evaluation tables, and streaming versions of the
invoice checks.  Everything is expressed with DataFrames, Spark SQL and
MLlib so that Catalyst plans the work and it scales with the cluster.

Layout:

* ``sources``   - declared schemas, table loading, ingestion, copies.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - end-to-end jobs (prepare, train, evaluate, dashboard).
* ``streaming`` - Structured Streaming jobs over landing invoices and lines.
* ``jobs``      - one callable per named query, taking ``(spark, root)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
