"""Row-level Spark SQL expression builders.

Each function takes Spark SQL expressions (usually column names) and returns an expression. The results
can be nested in array lambdas, work in both ``selectExpr`` and ``spark.sql``, and run entirely in the JVM.
"""
