"""Customer and sales analytics on Spark DataFrames.

The package turns ten raw retail tables (accounts, contacts, addresses, a small
geography, provincial tax rates and the sales order feed) into customer
profiles, activity labels, monthly sales reports and data-quality audits.

Layout:

* ``sources``    -- declared schemas and checked Parquet loading.
* ``functions``  -- column expressions shared by the operators.
* ``operators``  -- DataFrame-to-DataFrame building blocks.
* ``plans``      -- the queries users run: ``(spark, base_dir) -> DataFrame``.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
