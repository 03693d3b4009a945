"""martworks: warehouse pipelines for shop, cab-trip, lending and court data on Spark.

The package is organised by layer:

* ``functions``  -- column expressions (phone normalisation, age bands, date parsing ...)
* ``operators``  -- reusable DataFrame operators (cleaning, dedup, upserts, checks, documents)
* ``sources``    -- readers and writers (Parquet tables, CSV, JDBC, landed snapshots)
* ``plans``      -- the models and jobs of the four flows, each a function of DataFrames
* ``streaming``  -- the payment-status stream
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
