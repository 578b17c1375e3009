"""orgledger: Spark jobs that build and maintain a store of organisation profiles.

The jobs read a public registry extract (folders of headed CSV files), key lists, and an archive of
fetched profile pages; they extract structured fields from the JSON embedded in each page and keep
a keyed profile store up to date. Everything is expressed as DataFrame operations so that the same
code runs on a laptop and on a large cluster.
"""

import sys

from pyspark import cloudpickle

from orgledger.session import build_session, work_dir

# Python code that runs inside tasks (pandas UDFs, the fetch loop) is shipped by value, so
# executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "work_dir"]
