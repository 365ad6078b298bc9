"""Document and conversation jobs: listing, reading, prompting a text model and writing results.

Modules whose functions run inside executor Python workers register
themselves to be pickled by value, so executors need not have this package
installed.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Let Spark send the named module's functions to executors by value."""
    from pyspark import cloudpickle
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
