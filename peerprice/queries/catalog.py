"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect

from peerprice.queries import analysis, benchmark, diagnosis, intake, modelling, streams

QUERIES = {
    name: query
    for module in (benchmark, intake, diagnosis, analysis, modelling, streams)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
