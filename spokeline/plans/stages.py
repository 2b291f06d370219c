"""Sequential execution of flow stages, with retries."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from spokeline.sources import filesystem

log = logging.getLogger(__name__)

Stage = Callable[[], None]


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed stage, and the delay between attempts in seconds."""

    count: int = 2
    delay: float = 10.0

    def run(self, stages: Mapping[str, Stage]) -> None:
        """Run the stages in order. If a stage exhausts its retries, its exception aborts the flow."""
        for name, stage in stages.items():
            for _ in range(self.count):
                try:
                    stage()
                    break
                except Exception:
                    log.warning(
                        "Stage '%s' failed; trying again in %g s",
                        name,
                        self.delay,
                        exc_info=True,
                    )
                    time.sleep(self.delay)
            else:
                stage()


def get_pending_stages(
    spark: SparkSession, stages: Mapping[str, Stage], marker_dir: str
) -> dict[str, Stage]:
    """Return the stages with no success marker in `marker_dir`, each wrapped to write its marker on success."""

    def with_success_marker(stage: Stage, marker_path: str) -> Stage:
        def run() -> None:
            stage()
            filesystem.make_folder(spark, marker_path)

        return run

    marker_paths = {name: f"{marker_dir}/{name}" for name in stages}
    return {
        name: with_success_marker(stages[name], path)
        for name, path in marker_paths.items()
        if not filesystem.exists(spark, path)
    }
