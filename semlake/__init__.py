"""semlake: semantic-model and lakehouse analytics as Spark DataFrame jobs.

The package reads a BI estate as tables -- fetched item definitions (reports
and semantic models as base64 JSON envelopes), storage-engine snapshots,
fallback captures, refresh logs, listings and raw service responses -- and
turns them into flat, audited tables with ordinary DataFrame operations.

Layout:

* ``sources``    -- reading tables, decoding definition envelopes, parsing
                    service responses and stored HTML pages, loading files.
* ``functions``  -- explicit JSON schemas and reusable column expressions.
* ``operators``  -- DataFrame -> DataFrame transformations (model catalog,
                    report shredding, storage diagnostics, estate, refresh
                    history, semantic queries).
* ``plans``      -- maintenance jobs that write tables: refresh, compaction,
                    warming, measure changes, deployments, rebinding.
* ``streaming``  -- Structured Streaming jobs over the refresh log.
* ``jobs``       -- one function per named job, ``f(spark, tables_dir)``.
"""

__version__ = "0.1.0"
