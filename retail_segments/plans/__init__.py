"""Runnable jobs over a data folder.

Every public function here takes ``(spark, data_dir)`` - a SparkSession and
a folder holding the shop tables as ``<name>.parquet`` - reads the tables
with their declared schemas and returns the result as a DataFrame.  Jobs that
also write tables put them below the shared ``spark.checkpoint.dir`` unless
given an explicit output folder.

* ``behavior``  - behaviour-log metrics and the behaviour report job.
* ``customers`` - clean sales lines, RFM features, scores, tiers and the tiering job.
* ``segments``  - k-means segmentation, cluster quality and feature distributions.
* ``ingest``    - validated ingestion, deduplication, quality reports, database loads.
"""
