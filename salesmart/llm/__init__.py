"""Operators that turn crawled pages and raw documents into a language-model training corpus.

Documents have an integer `doc_id` and a `text`; pages have a `page_id`, a `url` and `html`. Words
are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
