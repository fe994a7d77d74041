"""Operators that prepare a text corpus for language model training.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column and append
their results as columns. They all handle edge cases the same way:

- Each input row produces one output row, so empty input produces empty output.
- Duplicate rows, and rows with a duplicate ``doc_id``, are separate documents. Where order matters,
  documents are sorted by ``doc_id`` ascending, nulls last.
- Other columns pass through, nulls included. Result columns overwrite columns of the same name.
- Texts are never truncated. Invalid UTF-8 bytes are replaced with U+FFFD.

The embedding and conversation operators document their own behaviour.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with the tasks, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
