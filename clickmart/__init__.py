"""clickmart: last-paid-click marketing attribution and reporting on Spark.

The library turns tracked web visits, CRM leads and ad-platform spend exports
into attribution tables, campaign marts, conversion series, unit economics and
spend/organic studies. Every job is expressed with the DataFrame API so that
Catalyst plans it and the cluster runs it; no row passes through Python.

Layout:

* ``sources``    - declared schemas, validated readers, ingest jobs, CSV export
* ``functions``  - Column-level rules: channel predicates, purchase rules,
                   rounding ratios, Pearson correlation
* ``operators``  - DataFrame -> DataFrame building blocks (attribution, spend,
                   funnel, time series, data quality, sketches)
* ``plans``      - the reports and jobs composed from the operators
* ``streaming``  - Structured Streaming and incremental-batch versions
"""

from clickmart.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
