"""Jobs and reports: each public function of ``(spark, root)`` reads the input
tables under ``root`` and returns a DataFrame.  SQL constants beside them
state the same results in plain SQL over the same tables (used by the tests).
"""
