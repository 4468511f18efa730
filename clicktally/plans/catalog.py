"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from . import api_jobs, archive_jobs, feed_jobs, store_jobs, wire_jobs


def jobs() -> dict:
    from ..streaming import jobs as stream_jobs
    named = {}
    for module in (archive_jobs, store_jobs, wire_jobs, feed_jobs, api_jobs, stream_jobs):
        for name in getattr(module, "JOBS", ()):
            named[name] = getattr(module, JOB_FUNCTIONS.get(name, name))
    return named


# Job names whose function has a different name.
JOB_FUNCTIONS = {"split_late": "split_late_clicks"}
