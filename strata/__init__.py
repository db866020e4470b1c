"""strata: a layered retail warehouse built from Spark DataFrame jobs.

Raw CRM and ERP extracts land in a raw (bronze) layer, reusable column and
DataFrame operators clean them into a silver layer, and a star schema of
customers, products and sales with dense surrogate keys is published as the
gold layer.  Data-quality rules report violations as tables.

Subpackages:

* ``strata.functions`` -- column expressions (trimming, code decoding, key
  surgery, date parsing, measure repair).
* ``strata.operators`` -- DataFrame operators (version history, surrogate
  keys, key-folded joins, quality checks, approximate summaries).
* ``strata.sources`` -- extract-line parsing, CSV/text readers and table IO
  with staged, swap-in writes.
* ``strata.plans`` -- the silver and gold builds, analytic marts and the
  layer loads composed from the operators.
* ``strata.streaming`` -- Structured Streaming variants of the sales
  cleaning, aggregation, quality counts and delivery ingest.
* ``strata.jobs`` -- one ``(spark, root)`` function per published query.
"""

from datetime import datetime

DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0, 0)

__all__ = ["DEFAULT_AS_OF"]
