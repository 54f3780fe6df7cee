"""basketflow: retail customer analytics on Spark.

Bronze workbook rows are cleaned into silver sale lines, shaped into a star
schema (three dimensions, two facts), scored on recency, frequency and
monetary value (RFM), and summarised in sales reports.  Every step is a
function from DataFrames to DataFrames so that Catalyst plans each job whole;
only the jobs in ``plans.refresh``, ``plans.ingest`` and ``streaming`` write.
"""

__all__ = ["schemas", "session"]
