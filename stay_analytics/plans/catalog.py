"""Every named job of the library, by name, for the command line and tests."""

from __future__ import annotations

import inspect

from stay_analytics.plans import batch, checks, markets, release, reports

_MODULES = [reports, markets, checks, batch, release]


def _collect() -> dict:
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


JOBS = _collect()
