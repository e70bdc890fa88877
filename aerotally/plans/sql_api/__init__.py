"""Reports exposed as Spark SQL functions and views."""
