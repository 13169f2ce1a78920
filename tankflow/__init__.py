"""tankflow: storage-tank telemetry analytics on Spark.

The library turns raw historian samples into per-tank readings, cuts each
tank's day into pump cycles and reports every delivery and draw-down with its
duration, quantity and flow rate.  Every step is a DataFrame operator built
from Spark SQL expressions, partitioned by tank (and run), so the same code
serves one day at one site or years across a fleet.
"""

from tankflow.settings import ReportSettings, DEFAULT_SETTINGS

__all__ = ["ReportSettings", "DEFAULT_SETTINGS"]
