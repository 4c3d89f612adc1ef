"""greenledger: supply-chain sustainability analytics on Apache Spark.

Loads company, emissions, pillar-score, supplier-audit, risk and opportunity
tables, checks them against data contracts, and computes Scope 3 shares,
weighted ESG composites, risk hotspots and heat maps, and a wide
company-by-year master table, all as lazy DataFrame operators.
"""

__version__ = "0.1.0"
