"""Row-level expression builders shared by batch jobs, streams and SQL views.

Each function takes Spark SQL expression strings and returns one for use in ``selectExpr``,
``where`` or ``spark.sql``. They use only built-in expressions, so execution stays in the JVM.
"""
