"""Training corpus preparation: filtering, deduplication, counting, mixing and sharding.

A documents table has an integer ``doc_id`` and a string ``text``, and may have any other columns. An operator
that adds a column overwrites any input column of the same name and leaves the others unchanged.
"""
