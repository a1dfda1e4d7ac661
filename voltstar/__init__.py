"""voltstar: a Spark-native star-schema warehouse for electricity prices,
datacenter facilities, facility energy readings and subsidy seed data.

The package conforms landed CSV lines and API payloads to typed warehouse
tables, enforces the declared table rules at scale, assigns dense surrogate
keys, profiles data quality and produces verification and reporting tables.
Every operator is a DataFrame-to-DataFrame function over Spark's built-in
expressions; input and output paths are always arguments.
"""

__version__ = "0.1.0"
