"""storelens: game-store catalog analytics on Apache Spark.

The package turns landed store-API responses into a clean catalog, normalizes
it into a star schema, computes market, pricing, platform, developer and
success statistics, and scores data quality per table and per record.

Layout:
    functions/  Column builders: indie rules, price tiers, ratings, text, dates.
    sources/    Table reads, landed JSON parsing, snapshots, versioned tables.
    operators/  DataFrame -> DataFrame jobs, one per analysis.
    plans/      Named jobs that bind operators to a folder of tables.
    streaming/  Structured Streaming jobs over landed responses and request logs.
"""

__version__ = "0.1.0"
