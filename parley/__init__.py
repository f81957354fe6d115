"""parley: support-chat analytics on Spark.

Reads chat message events and an orders feed, repairs malformed send times and
missing flags, and rolls messages up into conversation summaries (who wrote
first, how fast the agent replied, whether the issue was resolved), plus the
reports, incremental feeds and exports built around them.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own DataFrame and SQL operations; reading and writing happen at the edges
(``parley.sources``), multi-step runs live in ``parley.plans`` and streaming
jobs in ``parley.streaming``. ``parley.jobs`` wires each named query to the
input tables of a folder.
"""

__version__ = "0.1.0"
