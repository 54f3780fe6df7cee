"""Column expressions: cleaning rules, time arithmetic, RFM labels and cell parsing.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""
