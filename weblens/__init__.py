"""weblens: Spark-native analytics for web access logs, click streams and text.

The package turns raw log lines into typed tables and answers the questions a
web team asks of them: response statistics, frequent clients, top endpoints,
daily page views and unique visitors, busiest sessions, per-key rankings and
word counts, in batch and as streams.  Every operator is a function from
DataFrames to DataFrames built from native Spark SQL expressions, so Catalyst
plans, prunes and parallelises the work.

Layout:
    sources    readers for raw tables, text stores, catalog tables, cell logs
    sinks      writers: tuple text, compacted files, JDBC, cell puts
    functions  column expressions and the SQL functions toUpper, double_scala, sal_avg
    operators  parsers, aggregations, rankings and joins
    plans      named jobs that read a folder of tables and return a DataFrame
    streaming  Structured Streaming jobs with restartable state
"""

__version__ = "0.1.0"
