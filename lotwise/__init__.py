"""lotwise: Spark-native analytics for a used-vehicle marketplace.

The package turns stored listing pages into listing observations, lands and
loads them in daily batches or as file streams, keeps production, registry,
image and audit tables, checks data quality and answers market questions
(regional price gaps, price bands, supply trends) as composable DataFrame
functions.

Sub-packages:

- ``functions``: ``Column`` builders (parsing, typing, banding, patterns).
- ``sources``: table readers, file scans and sinks.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: composed jobs over a folder of tables.
- ``streaming``: Structured Streaming forms of the batch jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
