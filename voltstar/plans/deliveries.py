"""Loading a folder of delivered CSV files into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.plans.facilities import append_facilities
from voltstar.plans.prices import audit_by_file, load_price_lines, price_lines
from voltstar.session import scratch_path
from voltstar.sources.tables import read_landed


def load_deliveries(spark: SparkSession, folder: str, sites: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Load the facility and price files of ``folder`` and audit each file.

    ``folder`` holds ``facility_rows.csv`` and ``price_rows.csv``, each a header
    CSV file or a folder of them. Columns are matched by each file's own header.
    Facilities go after ``sites``, prices into the price fact, and rejected
    lines into the quarantine tables. One row per dataset and ``src_file``:
    lines, and how many of them were loaded, unmatched (no calendar day) and
    rejected.
    """
    warehouse = warehouse or scratch_path(spark, "warehouse")
    facilities = append_facilities(read_landed(spark, folder, "facility_rows"), sites, warehouse)
    prices = load_price_lines(price_lines(spark, folder), f"{warehouse}/fact_electricity_prices", f"{warehouse}/price_quarantine")
    audits = [audit_by_file(result.lines).select(F.lit(name).alias("dataset"), "*")
              for name, result in (("facility_rows", facilities), ("price_rows", prices))]
    return audits[0].unionByName(audits[1]).select("dataset", "src_file", "lines", "loaded", "unmatched", "rejected")
