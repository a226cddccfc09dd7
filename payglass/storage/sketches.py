"""Persist sketches of the register join across batches.

Threshold samples and peaks are both additive, so the sketch for a set of releases is the sum of its per-batch sketches.
Files superseded by a later delivery are still counted. This can only overestimate key skew and never affects results.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from payglass.cluster import collect_bounded, create_local_df
from payglass.operators.heavy_hitters import JoinSketch
from payglass.storage.table import OutputFolder, Partition

_RELEASE_KEY = ["portal", "release_id"]
_PEAK_SCHEMA = (
    "portal string, batch_no bigint, left_peak bigint, right_peak bigint, step bigint"
)


class SketchStore:
    """Manages the ``staff_id_samples`` and ``staff_id_peaks`` tables of a job that processes files in batches."""

    def __init__(self, outputs: OutputFolder):
        self._samples = outputs.table("staff_id_samples", *_RELEASE_KEY)
        self._peaks = outputs.table("staff_id_peaks", *_RELEASE_KEY)

    def add(
        self, sketches: Mapping[str, JoinSketch], files: DataFrame, batch_no: int
    ) -> None:
        """Append the per-portal ``sketches`` of a batch's ``files``. Replaying a batch is a no-op."""
        non_empty = {
            portal: sketch
            for portal, sketch in sketches.items()
            if sketch.left_peak or sketch.right_peak
        }
        if not non_empty:
            return
        peaks = [
            (portal, batch_no, sketch.left_peak, sketch.right_peak, sketch.step)
            for portal, sketch in non_empty.items()
        ]
        releases = files.select(*_RELEASE_KEY).distinct()
        self._samples.append(
            reduce(DataFrame.union, (sketch.sample for sketch in non_empty.values())),
            batch_no,
        )
        self._peaks.append(
            releases.join(
                create_local_df(files.sparkSession, peaks, _PEAK_SCHEMA), "portal"
            ),
            batch_no,
        )

    def of(self, releases: Collection[Partition]) -> dict[str, JoinSketch]:
        """Return the merged sketch of ``releases`` for each portal that has one, without reading source records."""
        if not self._peaks.folders(releases):
            return {}
        batch_peaks = self._peaks.read(releases).drop("release_id").distinct()
        totals = batch_peaks.groupBy("portal").agg(
            F.sum("left_peak"), F.sum("right_peak"), F.max("step")
        )
        sample = self._samples.read(releases)
        return {
            portal: JoinSketch(
                left_peak, right_peak, sample.filter(col("portal") == portal), step
            )
            for portal, left_peak, right_peak, step in collect_bounded(
                totals, "portals"
            )
        }
