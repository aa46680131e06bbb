"""End-to-end jobs over a folder of stored tables.

Every public function here takes ``(spark, folder)``: ``folder`` holds the
stored tables (``scan_points.parquet``, ``lidar_messages.parquet``, ...), and
the function returns the job's result as a DataFrame.  Jobs that must write
output put it in a new folder under the session's shared checkpoint folder.
"""
