"""Column expressions.  All are built from Spark SQL built-ins, so they run
inside whole-stage code generation; none is a Python UDF."""
