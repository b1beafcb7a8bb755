"""tillsight: customer segmentation for retail invoice data on Apache Spark.

The library turns raw shop invoice lines into clean lines, per-customer
Recency / Frequency / Monetary (RFM) features with scores and scaled
variants, answers exploratory revenue, basket, return and concentration
questions, and chooses a K-Means segmentation by quality, balance and
seed stability.  Every operator is a function from DataFrames to a
DataFrame, so Catalyst plans, prunes and pushes filters across a whole job.

Sub-packages:

* ``sources``   - table readers with pinned schemas, text export parsing, sinks
* ``functions`` - column expressions and distributed helpers (flags, ranks,
                  exact quantiles, fingerprints)
* ``operators`` - the query operators, each with its DuckDB reference SQL
* ``plans``     - end-to-end jobs that chain operators and write results
* ``streaming`` - Structured Streaming versions of cleaning and aggregation
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
