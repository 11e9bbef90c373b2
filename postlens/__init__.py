"""postlens: Spark jobs for social-media post performance.

The library turns a raw export of posts into clean posts, engagement KPIs and a
star schema, loads that star into a Parquet warehouse with insert-if-new rules,
reports on it, and fits MLlib models that predict engagement and segment posts.

Layout:

* ``functions`` -- column expressions (text, numbers, dates).
* ``sources``   -- readers and writers (the export, CSV, the warehouse, JDBC).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- end-to-end jobs that bind operators to the export's columns.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
