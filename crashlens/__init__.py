"""crashlens: road-crash record analytics on Apache Spark.

The package answers questions about police crash extracts (persons, units,
charges, damages, endorsements and restrictions) as lazy Spark DataFrame
plans.  Every analysis takes de-duplicated DataFrames and returns a
DataFrame; nothing is collected to the driver while a plan is built.

Layout:

- ``model``       table schemas and the code lists the analyses match on
- ``sources``     readers, de-duplication, writers and file-system helpers
- ``functions``   column expressions shared by analyses (code normal forms,
                  damage levels, blank tests, tie-break orderings)
- ``operators``   reusable DataFrame steps (top-k, ranked slices, top per
                  group, keep-top-N-values, per-key counting)
- ``plans``       the analyses themselves, grouped by subject
- ``streaming``   Structured Streaming versions of the incremental jobs
- ``jobs``        one callable per analysis taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
