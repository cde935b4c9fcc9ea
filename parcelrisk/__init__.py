"""parcelrisk: late-delivery analytics for online marketplaces on Apache Spark.

The library turns raw marketplace tables (orders, customers, line items,
products, sellers, reviews, payments, location points and a category
translation) into one labelled row per order, reports late-delivery rates and
customer satisfaction, trains class-balanced tree models with Spark MLlib and
scores new or hypothetical orders as low, medium or high risk, in batch or with
Structured Streaming.

Sub-packages:

* ``sources``   - readers and writers: raw tables, scoring requests, model bundles, reports
* ``functions`` - column expressions: timestamp parsing, delays, distances, risk bands
* ``operators`` - DataFrame -> DataFrame building blocks (rollups, medians, splits, metrics, models)
* ``plans``     - end-to-end jobs and named queries over a folder of raw tables
* ``streaming`` - continuous scoring, alerting and quarantine of arriving requests
"""

__version__ = "0.1.0"
