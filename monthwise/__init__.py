"""monthwise: mixed-frequency economic time series on Spark.

The package loads dated observations and forecast surveys incrementally and
idempotently, checks them against data contracts, aligns daily, per-meeting and
monthly series to one monthly table per entity, and derives compounded and
annualised rates, percent changes, moving averages and forecast accuracy.

Every operator is a ``DataFrame -> DataFrame`` function.  Entity keys (such as
``economy_id`` or ``series_id``) are parameters, so the same plan serves one
country's nine indicators or millions of series.

Layout:

* ``functions``  -- Column expressions (rounding, percent change, compounding).
* ``sources``    -- table readers, payload decoders, resume dates, request windows.
* ``operators``  -- staging, monthly alignment, windows, forecasts, quality checks,
  loading and sinks.
* ``plans``      -- whole jobs over a warehouse folder: marts, ingestion runs,
  dashboards and data-test suites.
* ``streaming``  -- Structured Streaming landing and mart refresh.
"""

__version__ = "0.1.0"
