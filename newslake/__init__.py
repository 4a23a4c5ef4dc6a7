"""newslake: a PySpark engine for multilingual news about African countries.

Stored listing pages and search-feed responses are turned into raw article
rows, staged as hourly CSV batches, cleaned (deduplicated, placeholders
blanked, countries, categories and dates normalized), loaded incrementally
into a star schema (one article fact table and six dimensions) and served by
filtered, ordered and paginated searches.

Sub-packages:

* ``functions`` -- column expressions (label folding, date parsing, ...).
* ``sources``   -- readers and writers: staged CSV, seed files, catalogs,
  the star warehouse and JSON export.
* ``operators`` -- DataFrame-to-DataFrame operators (page extraction, feed
  normalization, cleaning, warehouse loading, search).
* ``plans``     -- whole jobs over the stored tables, one per named query.
* ``streaming`` -- Structured Streaming versions of the collection and load
  jobs.
"""

__all__ = ["schemas", "session"]
