"""Making Python helpers that run inside tasks available on every executor.

Functions handed to ``mapInPandas``, ``applyInPandas`` and stateful
streaming operators are normally pickled by reference, which needs this
package installed on every executor. Registering their module for pickling
by value sends the code itself with each task instead, so the jobs also run
where the package is only on the driver.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
