"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` - the folder
holding the input tables - plus optional parameters, and returns a
DataFrame; jobs that produce tables write them below
``cabflow.session.table_root(spark, data_dir)``."""
