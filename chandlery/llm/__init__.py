"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Documents are rows with an integer ``doc_id`` and a ``text``. Each operator has its own module;
``queries`` applies them to a folder of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
