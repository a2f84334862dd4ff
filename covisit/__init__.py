"""covisit: item-to-item recommendations on Spark.

Customers' product views are reduced to a cosine-similarity model between
products (two products are similar when the same customers viewed both). The
model is trained as one Catalyst plan, kept fresh from a stream of view lines,
and served as top-k tables joined to request logs.

Subpackages:

* ``functions`` - column expressions (line parsing, query strings, rendering).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``sources`` - CSV history, the interaction store, the model store, exports.
* ``streaming`` - Structured Streaming ingest, refresh and serving.
* ``plans`` - whole jobs that compose the above over a folder of tables.
"""

INTERACTION_COLUMNS = ("customer", "product")
SIMILARITY_COLUMNS = ("p1", "p2", "value")
