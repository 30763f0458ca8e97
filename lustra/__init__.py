"""lustra: retail analytics, document retrieval and conversation scoring as Spark jobs.

Subpackages:

* ``sources``   - declared schemas of the raw feeds, file sources, table publishing.
* ``functions`` - column expressions shared by many jobs (money, text tokens, hashing).
* ``operators`` - DataFrame-to-DataFrame operators (current rows, retail measures,
  documents, vectors, conversations, scorers, generators).
* ``plans``     - jobs of ``(spark, folder)`` that read the feeds and compose operators.
* ``streaming`` - Structured Streaming jobs that keep results current as feeds arrive.
"""

__version__ = "0.1.0"
