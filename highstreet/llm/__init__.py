"""Text corpus preparation for language model training: filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this package. Its operators take a DataFrame with at least
``doc_id`` and ``text``, and follow these conventions in addition to any in their own docstrings:

* Null text is treated as an empty string, and text is never truncated.
* ``doc_id`` is not a primary key. It may be null or duplicated; each row is a separate document.
* Extra columns may have any name. Filters preserve them, and all other operators ignore them.
* Empty input produces an empty result with the usual schema.
"""
