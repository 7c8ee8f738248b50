"""Column expressions. All are built from Spark built-ins and run in generated code."""
