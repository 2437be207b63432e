"""Column expressions shared by the operators: text cleaning, typed parsing,
beat classification and message formatting.  All are built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation."""
