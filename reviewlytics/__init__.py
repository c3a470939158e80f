"""Analytics for app-store reviews on Apache Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions for text, parsing and numbers.
- ``sources``: readers, writers, shared scratch space and atomic table updates.
- ``operators``: DataFrame transformations, independent of input and output locations.
- ``plans``: batch jobs that read, transform, save and report.
- ``streaming``: incremental versions of those jobs, using Structured Streaming.
- ``queries``: every analysis as a function of ``(spark, folder)``.
"""

__version__ = "0.1.0"
