"""Shopper behaviour analytics and customer segmentation on Spark.

The package turns a raw behaviour log and raw sales lines into traffic,
paying-user, repurchase and funnel metrics, recency/frequency/monetary
scores and value tiers, and k-means customer segments with their quality
measures.  Every step is a DataFrame-to-DataFrame function so that Catalyst
plans the whole chain; the few results that must pass through the Spark
driver (quantile edges, cluster centres, bin limits) are bounded in size.

Subpackages:

* ``functions``  - Column-level helpers: strict text parsing, day arithmetic, labels.
* ``sources``    - declared schemas, table readers, JDBC reading, ingest with quarantine, writers.
* ``operators``  - the analytical operators (traffic, funnel, repurchase, RFM, clustering, ...).
* ``plans``      - runnable jobs over a data folder: each takes ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming ingestion and continuously maintained aggregates.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
