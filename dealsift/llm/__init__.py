"""Prepares text for training language models: extraction, scoring, deduplication, mixing, packing and sharding.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* null or duplicate ``doc_id`` values are allowed, and every input row gets its own result;
* other columns never affect a result, whatever their names, and filters pass them through unchanged;
* an empty input produces an empty result.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
