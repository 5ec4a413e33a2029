"""postsearch: ingest, search and rank microblog posts with Spark.

Modules:

- ``schemas``: declared schemas of every table.
- ``sources``: readers for stored tables, capture files, profile documents, JDBC.
- ``functions``: column expressions (matching, timestamps, entities, JSON checks).
- ``operators``: DataFrame-to-DataFrame steps (ingest, search, drill-downs, reports).
- ``plans``: end-to-end plans (search, cards, batch search, ingest, layouts).
- ``streaming``: Structured Streaming versions of ingest and the live reports.
- ``jobs``: ready-to-run jobs over a folder of stored tables.
"""
