"""spokehouse: a Spark-native sales warehouse for a bicycle retailer.

CRM and ERP extracts are ingested into a raw (bronze) layer, cleansed and
conformed (silver), modelled as a star schema (gold) and summarised in
customer and product reports and data-quality checks.  Every step is a
DataFrame-to-DataFrame function, so the whole warehouse runs as ordinary
Spark jobs and scales with the cluster.
"""

from datetime import date

DEFAULT_AS_OF = date(2025, 6, 30)

__all__ = ["DEFAULT_AS_OF"]
