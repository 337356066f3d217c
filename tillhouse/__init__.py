"""Tillhouse: a retail data warehouse on PySpark.

It ingests JSON batches of customers, orders and inventory, tracks their history in a Data Vault and
in SCD Type 2 dimensions, and maintains daily marts that handle late-arriving data.
"""

__version__ = "0.1.0"
