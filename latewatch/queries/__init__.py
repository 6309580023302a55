"""Named queries. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries that run a full job write its outputs to a new scratch folder. To persist the outputs, call
the job in `latewatch.plans` or `latewatch.streaming` directly with your own output folder.
"""
