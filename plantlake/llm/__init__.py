"""Text corpus preparation for language model training.

Operators take a table of documents with an integer ``doc_id`` and a ``text`` column. Some also read
``lang`` and ``source``. Nothing else in the library depends on this package.
"""

from plantlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
