"""Job reports: counts and short rankings, logged as one JSON line each."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

logger = logging.getLogger("reelbasket")


def report(job: str, metrics: Mapping[str, Any]) -> None:
    """Log job metrics as JSON and set the log record's ``job`` and ``facts`` attributes."""
    metrics_json = json.dumps(metrics, ensure_ascii=False)
    logger.info("%s %s", job, metrics_json, extra={"job": job, "facts": metrics})
