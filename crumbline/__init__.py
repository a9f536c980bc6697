"""crumbline: retail-sales ELT and KPI jobs for a bakery franchise chain, on Apache Spark.

Six raw sources (sales, customers, suppliers, franchises, customer reviews and curated
review chunks) move through three layers:

* bronze: unchanged copies stamped with a load time,
* silver: cleaned entities plus one wide, enriched row per sale,
* gold: revenue, order, customer, payment and product KPIs.

Everything is expressed with the DataFrame API so that Catalyst plans it and the work
runs distributed. Sub-packages:

* ``sources``: reading the raw tables, declared schemas, the layered table store.
* ``functions``: column expressions (money in cents, calendar parts, text keys, fills).
* ``operators``: DataFrame -> DataFrame building blocks (cleaning, enrichment, KPIs,
  quality reports, analytics, sketches, graph and model jobs).
* ``plans``: jobs that read the sources from a folder and return a result, one per report.
* ``streaming``: Structured Streaming versions of the sales and review feeds.
"""

__version__ = "0.1.0"
