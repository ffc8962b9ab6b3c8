"""Keep driver-side linear algebra on one BLAS thread.

The model solves on the driver are small (matrices sized by the number of
terms).  A multi-threaded BLAS competing with the Spark threads in the same
process can be orders of magnitude slower, so solves run single-threaded.
"""

from __future__ import annotations

import contextlib
import ctypes
import glob
import os

import numpy as np


def _openblas():
    folder = os.path.join(os.path.dirname(np.__file__), "..", "numpy.libs")
    for path in glob.glob(os.path.join(folder, "*openblas*")):
        try:
            lib = ctypes.CDLL(path)
        except OSError:
            continue
        for prefix, suffix in (("scipy_openblas", "64_"), ("scipy_openblas", ""), ("openblas", "64_"), ("openblas", "")):
            setter = getattr(lib, f"{prefix}_set_num_threads{suffix}", None)
            getter = getattr(lib, f"{prefix}_get_num_threads{suffix}", None)
            if setter is not None and getter is not None:
                return setter, getter
    return None


_CONTROL = _openblas()


@contextlib.contextmanager
def single_thread():
    """Run the block with one BLAS thread, restoring the previous count afterwards."""
    if _CONTROL is None:
        yield
        return
    setter, getter = _CONTROL
    before = getter()
    setter(1)
    try:
        yield
    finally:
        setter(before)
