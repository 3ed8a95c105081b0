"""Registry stage: maintain a snapshot of already registered ISRCs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlake.operators.rules import registry_snapshot
from claimlake.plans.stage import StageReport
from claimlake.sources.lake import Lake


def refresh_registry(lake: Lake, registry_export: DataFrame) -> StageReport:
    """Overwrite the snapshot with the ISRCs in ``registry_export``. An empty export clears the snapshot."""
    isrc_count = lake.registry_snapshot.replace(registry_snapshot(registry_export))
    return StageReport("registry", {"isrcs": isrc_count}, lake.registry_snapshot.read())
