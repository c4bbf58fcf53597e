"""tillroll: a retail sales warehouse built as Spark DataFrame jobs.

Raw invoice lines are profiled, cleaned with an account of every rejected
line, turned into a star schema (customers, products, dates, countries and a
sales fact), validated, and reported on.  Every step is a function from
DataFrames to DataFrames, so Catalyst plans the whole chain and the work is
spread over the cluster.
"""

__version__ = "0.1.0"
