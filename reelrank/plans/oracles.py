"""Reference SQL for the jobs, keyed by job name.

Each job whose result can be stated exactly has a SQL constant, named after
the job, beside its code.  The SQL is written for DuckDB with the stored
tables registered as views under their names; the tests run it and compare
its rows with the Spark job's.  Jobs whose results depend on a fit or a
sketch have none; they are tested by invariants instead.
"""

from __future__ import annotations

import inspect

from reelrank.plans import catalog, history, modeling, reports, saved_model

_MODULES = (history, catalog, reports, saved_model, modeling)


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every job with reference SQL."""
    out: dict[str, str] = {}
    for module in _MODULES:
        for attr in dir(module):
            if not attr.endswith("_SQL"):
                continue
            name = attr[: -len("_SQL")].lower()
            fn = getattr(module, name, None)
            if (callable(fn) and getattr(fn, "__module__", None) == module.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]):
                out[name] = getattr(module, attr)
    return out
