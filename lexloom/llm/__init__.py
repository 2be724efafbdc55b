"""Operators that prepare a corpus for training a language model.

Each takes a table with an integer id column and a text column. Unless documented otherwise:

* Null text is treated as empty, and text is never truncated.
* Ids need not be unique. Null ids sort last.
* Other columns are never read, regardless of name. Operators that return input rows pass them through.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor reruns only its active tasks.
"""
