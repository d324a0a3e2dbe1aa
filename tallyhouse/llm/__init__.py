"""Turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. There are two kinds of operator:

- A *report* returns per-document results without the text. It is keyed by ``doc_id`` and ``text_hash``,
  so documents with null or duplicate ids are distinguished by their text. A report reads only its
  documented input columns, so other columns cannot cause name collisions.
- A *transform* preserves all input columns and adds new ones. An input column with the same name as
  an added column is overwritten.

Null text is treated as empty, text is never truncated, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
