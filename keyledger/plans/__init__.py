"""Jobs over the store's log tables.

Each public function takes a Spark session and the folder holding the log
tables (``<base>/<table>.parquet``), plus its own parameters, and returns a
DataFrame.  Nothing is collected; writing is left to the caller or to
:mod:`keyledger.plans.audit`.
"""
