"""Jobs: each binds a tables directory to the operators and returns the result
DataFrame.  A job takes ``(spark, tables_dir)``; reference SQL for DuckDB,
where a job's result can be stated in SQL, sits beside it as a constant named
``<JOB>_SQL`` over views named after the tables."""
