"""Wall-clock timing for job stages."""

import logging
import time
from collections.abc import Iterator, MutableMapping
from contextlib import contextmanager

_log = logging.getLogger(__name__)


@contextmanager
def timed(seconds: MutableMapping[str, float], stage: str) -> Iterator[None]:
    """Record the block's elapsed time in ``seconds[stage]``. Nothing is recorded if the block raises."""
    start_time = time.perf_counter()
    yield
    seconds[stage] = time.perf_counter() - start_time
    _log.info("%s took %.2f s", stage, seconds[stage])
