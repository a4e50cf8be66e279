"""docstream: turn streams of XML messages into queryable document collections on Spark.

The package is organised by role:

* ``sources``   read topic records (broker or files) and tables.
* ``functions`` column expressions: XML and JSON conversion, ids, paths, words.
* ``operators`` DataFrame-to-DataFrame operations on collections and message logs.
* ``streaming`` Structured Streaming jobs built from the operators.
* ``plans``     ready-made jobs over a folder of tables, one function per job.
"""
