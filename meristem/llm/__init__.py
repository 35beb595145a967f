"""Text preprocessing for language-model training: filter, deduplicate, mix, tokenize and pack.

Operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column; some also
read ``lang`` or ``source``. The rest of the library does not depend on this package.
"""
