"""Job entry points.

Every job takes ``(spark, source_dir)``: it reads the raw tables delivered as
``<source_dir>/<table>.parquet``, runs one plan and returns the result as a
DataFrame.  Jobs that publish datasets or warehouse tables write them under
the session's shared folder (see :mod:`mobilake.session`) and return what was
stored, read back.
"""
