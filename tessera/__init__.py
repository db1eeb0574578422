"""tessera: hiring-funnel, brand-sentiment, retail and candidate-ranking analytics on Spark.

The package is a set of pure ``DataFrame -> DataFrame`` functions grouped by domain:

* ``tessera.sources``   declared schemas, readers and writers for the raw tables
* ``tessera.functions`` column-expression helpers shared by every domain
* ``tessera.operators`` reusable operators: data quality, distributed ordering, text, scoring
* ``tessera.plans``     the analytical queries of each domain, plus ``jobs`` that bind them to tables
* ``tessera.streaming`` Structured Streaming jobs (crisis alerts, candidate registry, live leaderboard)
"""

__version__ = "0.1.0"
