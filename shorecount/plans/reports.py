"""Data quality reports, published alongside a job's results so that bad input can be fixed."""

import logging

from pyspark.sql import DataFrame

from shorecount.sources.store import publish

_log = logging.getLogger(__name__)


def publish_report(findings: DataFrame, output: str, name: str) -> None:
    """Publish findings to ``<output>/reports/<name>``. An empty report clears the previous one."""
    published = publish(findings, f"{output}/reports/{name}")
    if _log.isEnabledFor(logging.INFO):
        _log.info("%s: %d to look at", name, published.count())
