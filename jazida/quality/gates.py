"""Quality gates that log check failures and optionally fail the run."""

import logging

from jazida.errors import GateFailed
from jazida.quality.rules import ERROR

log = logging.getLogger(__name__)


def report_failures(
    description: str, count: int, severity: str, fail_on_error: bool = False
) -> None:
    """Log failures at their severity. With ``fail_on_error``, errors raise :class:`GateFailed`."""
    if not count:
        return
    log.log(
        logging.ERROR if severity == ERROR else logging.WARNING,
        "%s: %d",
        description,
        count,
    )
    if severity == ERROR and fail_on_error:
        raise GateFailed(f"{description}: {count}")
