"""Ready-made jobs and reports over a folder of landing tables.

Each public function takes a SparkSession and the folder holding the tables
(``log_records``, ``csv_records``, ``shards``, ``lease_checkpoints``,
``lander_specs``, ``landed_logs`` ... as ``<name>.parquet``) and returns a
DataFrame.  Jobs that land files write under the session's checkpoint folder
(``spark.checkpoint.dir``) and return what they landed, read back.
"""
