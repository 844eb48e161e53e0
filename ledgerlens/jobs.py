"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlens.plans import (
    analysis,
    audits,
    close,
    holders,
    imports,
    market,
    modelling,
    updates,
)
from ledgerlens.streaming import market as market_streams
from ledgerlens.streaming import royalties as royalty_streams
from ledgerlens.streaming import sales as sales_streams

_BATCH_MODULES = (close, holders, audits, analysis, updates, imports, market, modelling)
_STREAMING_MODULES = (sales_streams, royalty_streams, market_streams)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
