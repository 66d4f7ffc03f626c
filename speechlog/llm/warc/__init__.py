"""Web archives (WARC, ISO 28500) as a Spark data source.

`records` implements the file format, `source` provides the Spark data source, and `pages` archives
a table of pages with payload deduplication.
"""
