"""Cache serialized task code for reuse across thousands of short jobs.

This package's functions and classes are shipped with each job, and pickling them can take longer than the job itself.
"""

import io
import pickle
from collections.abc import Callable
from functools import cache
from types import FunctionType
from typing import Any

from pyspark import cloudpickle

from foldsmith.session import reduce_worker_gc_overhead

_PACKAGE = __name__.partition(".")[0]
_cached_dumps = cache(cloudpickle.dumps)


def preserialize(func: Callable) -> Callable:
    """Wrap `func` for use in a task, pickling its data immediately and caching its pickled code.

    Build `func` with `partial` from top-level functions and classes: a closure would miss the cache every time.
    """
    code_ids, buffer = {}, io.BytesIO()

    class DataPickler(pickle.Pickler):
        def persistent_id(self, obj: Any) -> int | None:
            is_package_code = (
                isinstance(obj, (type, FunctionType))
                and obj.__module__.partition(".")[0] == _PACKAGE
            )
            return code_ids.setdefault(obj, len(code_ids)) if is_package_code else None

    DataPickler(buffer).dump(func)
    pickled_data = buffer.getvalue()
    pickled_code = _cached_dumps(tuple(code_ids))

    def deserialize_and_call(*args: Any) -> Any:
        class DataUnpickler(pickle.Unpickler):
            persistent_load = pickle.loads(pickled_code).__getitem__

        reduce_worker_gc_overhead()
        return DataUnpickler(io.BytesIO(pickled_data)).load()(*args)

    return deserialize_and_call
