"""starmart: a Spark-native salary star-schema warehouse and its OLAP analyses.

The package cleans and reconciles raw survey, country and cost-of-living
tables, builds a validated star schema (surrogate keys, hierarchies, Unknown
members, a bridge for the multi-valued languages answer) and answers OLAP
questions over non-additive measures with exact, distributed medians.

Layout:
    functions/  column expressions (trimming, missing tokens, rounding, parsing)
    sources/    declared schemas, table readers, CSV and landing-folder scans,
                the versioned warehouse store
    operators/  reusable DataFrame operators (exact quantiles, keys,
                reconciliation, OLAP helpers, constraint checks)
    plans/      the salary warehouse build and every analysis over it
    streaming/  Structured Streaming jobs over arriving survey answers
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
