"""Jobs: one function per report taking a SparkSession and the folder of the feed tables, plus
DuckDB statements (*_sql modules) that restate results for the tests."""
