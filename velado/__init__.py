"""velado: find and protect personal data in Spark tables and streams.

Subpackages:

* :mod:`velado.functions` - Column functions: canonical text, keyed tokens,
  format-preserving encryption, validators.
* :mod:`velado.operators` - DataFrame operators: detection, discovery, policy
  application, redaction, EAV handling, token joins, exports.
* :mod:`velado.sources` - file scans and sinks.
* :mod:`velado.streaming` - streaming protection jobs.
* :mod:`velado.plans` - ready-made jobs over a folder of tables.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few Arrow UDFs of this package are shipped to executors by value, so that
# Python workers need not have the package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
