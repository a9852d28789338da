"""Load, score, triage and audit auto insurance claims on Apache Spark.

functions   column expressions: fraud rules, text templates, JSON and text handling
operators   DataFrame transformations and reports
sources     readers, and tables with atomic writes
plans       batch jobs that combine operators and write tables
streaming   Structured Streaming versions of the batch jobs
learning    models trained on labelled claims
queries     predefined queries over a directory of Parquet tables
"""
