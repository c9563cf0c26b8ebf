"""Look-through analytics for private-fund portfolio data on Spark.

The package turns raw fund and company extracts, as delivered by fund
administrators, into a dimensional model: staged tables, three dimensions,
transaction and valuation facts with restatement flags, fund NAV rolled
forward through cashflows, and two look-through methods that allocate fund
value to portfolio companies.  Data-quality checks, bitemporal history and
streaming refresh jobs sit on top.

Layout:

* ``functions``  -- column expressions (keys, dates, text cleaning, ratios)
* ``sources``    -- declared raw schemas, landing-zone reads, layer writes
* ``operators``  -- reusable DataFrame -> DataFrame building blocks
* ``plans``      -- the models and reports, composed from operators
* ``streaming``  -- Structured Streaming ingestion and incremental refresh
* ``jobs``       -- one entry point per job, taking (spark, source_dir)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
