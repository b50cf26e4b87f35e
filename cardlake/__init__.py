"""cardlake: card-transaction fraud features on Spark.

Transactions arrive as monthly CSV drops or as JSON messages on a topic. They
are typed, validated, de-duplicated on their transaction key and appended to a
raw table. Quarterly jobs turn the raw table into two kinds of versioned
feature snapshots (per category and state over all history, and per category
for one calendar quarter), and lookups answer filtered and latest-run reads.

Everything is expressed with DataFrames, Spark SQL functions and Structured
Streaming; see the subpackages:

* ``functions``  column-level helpers (quarters, lenient numbers, rounding)
* ``sources``    the topic, the CSV drops, the raw table and the feature stores
* ``operators``  decode, coerce, validate, de-duplicate, aggregate, look up
* ``plans``      batch jobs and the named reports over a warehouse folder
* ``streaming``  resumable ingest from the topic or a folder of drops
"""

__version__ = "0.1.0"
