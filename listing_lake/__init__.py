"""listing_lake: marketplace product listings, from stored API responses and
landed feed files to checked silver and gold tables and catalog reports,
as Spark DataFrame jobs."""

from pyspark import cloudpickle

import listing_lake as _package

# Ship this package's Python code (UDFs, partition functions) with each
# task, so executors need not have it installed.
cloudpickle.register_pickle_by_value(_package)
