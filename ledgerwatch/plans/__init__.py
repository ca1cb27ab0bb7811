"""Job definitions. Each job takes a Spark session, a data directory and optional settings, and returns a DataFrame.

Jobs that write files take ``out_dir``. Jobs that can be expressed in plain SQL have a reference query in ``sql/``.
"""
