"""orderlens: customer analytics over marketplace order history, built on Spark.

The package turns raw registrations, an order feed, payments and order lines into
funnels, cohort retention, revenue concentration, rule-based customer segments,
data-quality reports and incremental (streaming) tables. Every analysis is a
``DataFrame -> DataFrame`` function planned by Catalyst; ``orderlens.plans.jobs``
wraps each one as a job that reads the raw tables from a folder.
"""

__version__ = "0.1.0"
