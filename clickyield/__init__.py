"""clickyield: partner-marketing analytics on Apache Spark.

Turns raw click logs (a parquet click table or raw CSV export lines) into a
warehouse of partners, campaigns, daily traffic and daily conversions; joins
them into an analytics fact; and computes KPIs (CTR, conversion rate, EPC,
AOV, ROI), rankings, partner segments, data-quality checks and a stakeholder
report.  Every operator is a DataFrame -> DataFrame transform built from
Spark's own expressions, so Catalyst plans it and it runs unchanged on a
laptop or a cluster.

Layout:
    functions/  Column expressions (keyed draws, division rules, parsing, text)
    sources/    table readers/writers, CSV export parsing, warehouse storage
    operators/  the transforms (cleaning, dimensions, rollups, fact, KPIs, ...)
    plans/      multi-step jobs: ingestion, reports, dashboard, incremental load
    streaming/  Structured Streaming versions of the click-log ingestion
"""

__version__ = "0.1.0"
