"""Text corpus preprocessing for language model training: filtering, deduplication, scanning and tokenization.

Every operator takes `docs`, a DataFrame with an integer `doc_id` and a string `text`. The following rules apply to all
operators; see each operator's docstring for additional ones.

* Null text is treated as an empty string. Null ids are valid and sort first.
* Ids need not be unique. Each row is a document, so a repeated row is a duplicate with its own output row.
* Each text is processed in full. Task memory scales with the longest text, not with the corpus size.
* Extra columns may have any name. Reports omit them, and filters pass them through unchanged.
* Empty input produces an empty result with the usual output schema.

`jobs` applies each operator to the tables in a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
