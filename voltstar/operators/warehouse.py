"""The eleven warehouse tables and their declared rules."""

from __future__ import annotations

from voltstar.operators.contracts import Col, Table

ALLOWED_DATA_TYPES = ("actual", "projection")
ALLOWED_REGION_TYPES = ("state", "iso_rto")

DIM_DATE = Table("dim_date", (
    Col("date_id", "int", required=True),
    Col("full_date", "date", required=True),
    Col("year", "int", required=True, low="2000", high="2100"),
    Col("quarter", "int", required=True, low="1", high="4"),
    Col("month", "int", required=True, low="1", high="12"),
    Col("month_name", "varchar", length=20),
    Col("week", "int", low="1", high="53"),
    Col("day_of_week", "int", low="1", high="7"),
    Col("is_weekend", "boolean", default=False),
), key=("date_id",), unique=(("full_date",),),
    description="Calendar days with their year, quarter, month, ISO week and weekday")

DIM_DATACENTERS = Table("dim_datacenters", (
    Col("datacenter_id", "long", required=True),
    Col("name", "varchar", length=255, required=True),
    Col("company", "varchar", length=100, required=True),
    Col("location_city", "varchar", length=100, code="city"),
    Col("location_state", "char", length=2, required=True, code="state"),
    Col("latitude", "decimal", 10, 8, low="24", high="71"),
    Col("longitude", "decimal", 11, 8, low="-180", high="-66"),
    Col("capacity_mw", "decimal", 10, 2, low="0", code="capacity", range_code="negative"),
    Col("is_ai_focused", "boolean", default=False),
    Col("opening_date", "date"),
    Col("renewable_energy_pct", "decimal", 5, 2, low="0", high="100", code="renewable"),
    Col("last_updated", "timestamp"),
), key=("datacenter_id",),
    description="Datacenter facilities: operator, location, capacity and energy mix")

DIM_ENERGY_REGIONS = Table("dim_energy_regions", (
    Col("region_id", "long", required=True),
    Col("region_name", "varchar", length=100, required=True),
    Col("region_type", "varchar", length=20, allowed=ALLOWED_REGION_TYPES),
    Col("grid_operator", "varchar", length=100),
    Col("description", "text"),
), key=("region_id",), unique=(("region_name",),))

FACT_ELECTRICITY_PRICES = Table("fact_electricity_prices", (
    Col("price_id", "long", required=True),
    Col("region", "varchar", length=100, required=True),
    Col("date_id", "int", required=True),
    Col("price_per_kwh", "decimal", 10, 4, low="0", range_code="negative"),
    Col("price_cents_per_kwh", "decimal", 10, 4, low="0", range_code="negative"),
    Col("sales_mwh", "decimal", 15, 2),
    Col("price_type", "varchar", length=50, default="average"),
    Col("sector", "varchar", length=50),
), key=("price_id",),
    description="Monthly retail electricity prices and sales by region and sector")

FACT_ENERGY_CONSUMPTION = Table("fact_energy_consumption", (
    Col("consumption_id", "long", required=True),
    Col("datacenter_id", "long", required=True, code="datacenter"),
    Col("date_id", "int", required=True),
    Col("energy_consumed_mwh", "decimal", 15, 2, low="0", code="energy", range_code="negative"),
    Col("renewable_energy_mwh", "decimal", 15, 2, low="0", code="renewable", range_code="negative"),
    Col("pue_ratio", "decimal", 4, 2, low="1", code="pue", range_code="below_one"),
    Col("source", "varchar", length=100),
), key=("consumption_id",))

STATE_SUBSIDIES = Table("state_subsidies", (
    Col("state", "char", length=2, required=True),
    Col("state_name", "varchar", length=50, required=True),
    Col("annual_subsidy_millions", "decimal", 10, 2),
    Col("year_reported", "int"),
    Col("subsidy_2020_millions", "decimal", 10, 2),
    Col("subsidy_2024_millions", "decimal", 10, 2),
    Col("pct_change_2020_2024", "decimal", 10, 2),
    Col("roi_per_dollar", "decimal", 5, 2),
    Col("has_dc_in_dataset", "boolean", default=False),
    Col("source", "varchar", length=255),
), key=("state",), description="Disclosed annual state subsidies for datacenters")

SUBSIDY_TIMELINE = Table("subsidy_timeline", (
    Col("id", "long", required=True),
    Col("state", "char", length=2, required=True),
    Col("year", "int", required=True),
    Col("subsidy_millions", "decimal", 10, 2, required=True),
    Col("source", "varchar", length=255),
), key=("id",), description="Yearly subsidy amounts per state, for growth charts")

DC_CONSUMPTION_PROJECTIONS = Table("dc_consumption_projections", (
    Col("year", "int", required=True),
    Col("us_dc_consumption_twh", "decimal", 10, 2),
    Col("us_dc_pct_of_total", "decimal", 5, 2),
    Col("global_dc_consumption_twh", "decimal", 10, 2),
    Col("data_type", "varchar", length=20, allowed=ALLOWED_DATA_TYPES),
    Col("source", "varchar", length=255),
), key=("year",), description="Measured and projected datacenter electricity use, US and global")

VIRGINIA_METRICS = Table("virginia_metrics", (
    Col("metric", "varchar", length=100, required=True),
    Col("value", "decimal", 15, 2),
    Col("unit", "varchar", length=50),
    Col("year", "int"),
    Col("source", "varchar", length=255),
    Col("notes", "text"),
), key=("metric",), description="Named Virginia datacenter indicators with their units")

PRICE_PROJECTIONS = Table("price_projections", (
    Col("year", "int", required=True),
    Col("national_avg_price_cents", "decimal", 10, 2),
    Col("national_projected_increase_pct", "decimal", 10, 2),
    Col("virginia_projected_increase_pct", "decimal", 10, 2),
    Col("data_type", "varchar", length=20, allowed=ALLOWED_DATA_TYPES),
    Col("source", "varchar", length=255),
), key=("year",), description="National average retail price, measured and projected")

PUBLIC_HEALTH_IMPACT = Table("public_health_impact", (
    Col("metric", "varchar", length=100, required=True),
    Col("value_2023", "decimal", 15, 2),
    Col("value_2030_projected", "decimal", 15, 2),
    Col("unit", "varchar", length=50),
    Col("source", "varchar", length=255),
    Col("notes", "text"),
), key=("metric",), description="Estimated public health effects of datacenter power generation")

WAREHOUSE_TABLES = (
    DIM_DATE, DIM_DATACENTERS, DIM_ENERGY_REGIONS, FACT_ELECTRICITY_PRICES,
    FACT_ENERGY_CONSUMPTION, STATE_SUBSIDIES, SUBSIDY_TIMELINE,
    DC_CONSUMPTION_PROJECTIONS, VIRGINIA_METRICS, PRICE_PROJECTIONS, PUBLIC_HEALTH_IMPACT,
)

# Seed tables as landed, and the warehouse table each one fills.
SEED_TARGETS = {
    "subsidy_states": STATE_SUBSIDIES,
    "subsidy_years": SUBSIDY_TIMELINE,
    "outlook_consumption": DC_CONSUMPTION_PROJECTIONS,
    "outlook_prices": PRICE_PROJECTIONS,
    "metric_values": VIRGINIA_METRICS,
    "health_metrics": PUBLIC_HEALTH_IMPACT,
}
