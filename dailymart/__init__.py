"""dailymart: daily snapshot analytics on Spark.

Loads a national rental-listings export (NDJSON) and daily CSV drops of customer
companies under declared schemas, rejects batches that break key, date or
required-field rules, upserts companies by id, and publishes a date-partitioned
mart that compares distinct listings and customers per city.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; reads and writes sit at the edges (``sources``, ``sinks``), composite
jobs live in ``plans`` and incremental jobs in ``streaming``.
"""

__version__ = "0.1.0"
