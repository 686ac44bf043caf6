"""Clean, deduplicate and pack a text corpus for language-model training.

Operators that score or flag documents share this contract:

- Every input row is returned exactly once, with the operator's columns added. Input columns with
  the same name as an added column are overwritten; all others pass through, regardless of name.
- A document is identified by its id and text. Rows that duplicate both count as one document and
  get the same result. Rows with different texts are separate documents, even if their ids are
  equal or null.
- Null text is treated as an empty string. Texts are never truncated.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
