"""tidemark: data preparation and data-quality jobs for loan tables, built on Spark.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column`` functions
(cleaning, deduplication, imputation, encoding, reshaping, checks, profiling) plus the
loan jobs composed from them. Every function builds a Spark plan; nothing runs on the
driver beyond small, size-checked summaries.

Layout:

* ``tidemark.functions``  column expressions (labels, keys, safe arithmetic, URLs, geo)
* ``tidemark.sources``    readers and writers (CSV lines, tables, layers, series)
* ``tidemark.operators``  table operators (clean, dedup, features, reshape, checks, profile)
* ``tidemark.plans``      the loan, repayment and application jobs
* ``tidemark.streaming``  incremental versions of ingest and staging
"""

__version__ = "0.1.0"
