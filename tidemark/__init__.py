"""tidemark: marketplace web-archive listing analytics as Spark jobs.

Turns crawl index records, archived response bodies, archived API payloads and
parsed listing rows into de-duplicated, merged, priced and feature-rich listing
tables.  Every job is a DataFrame plan: Column builders live in
``tidemark.functions``, DataFrame -> DataFrame operators in
``tidemark.operators``, table readers and writers in ``tidemark.sources``,
named end-to-end jobs in ``tidemark.plans`` and incremental / streaming jobs in
``tidemark.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
