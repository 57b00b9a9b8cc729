"""ebbflow: change feeds, channels, outboxes, tenancy and routing evaluation on Spark.

Every job is a function from DataFrames to DataFrames. Batch jobs live in
``ebbflow.operators``; their streaming forms in ``ebbflow.streaming``; the
named, ready-to-run jobs over a folder of tables in ``ebbflow.plans``.
"""

__version__ = "0.1.0"
