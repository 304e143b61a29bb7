"""ledgerline: retail sales ETL, warehouse and reporting on Apache Spark.

The package turns raw retail sales files (customers, products, transaction
headers, line items, order status events) and ETL run logs into cleansed
production tables, a star-schema warehouse, business reports, data quality
scores and pipeline health checks. Every operator is a function from
DataFrames to DataFrames built from Spark's own expressions, so the same code
runs on a laptop and on a cluster.

Layout:
    functions/  reusable column expressions (text clean-up, exact money maths,
                seeded draws)
    sources/    readers and writers: staging tables, CSV/JSON files, JDBC,
                versioned table folders
    operators/  DataFrame -> DataFrame building blocks grouped by domain
    plans/      jobs that wire sources to operators, one function per report
                or job taking ``(spark, folder)``
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
