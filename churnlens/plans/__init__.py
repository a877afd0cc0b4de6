"""Jobs: functions of (spark, tables_dir, **params) that read the tables and return a result."""
