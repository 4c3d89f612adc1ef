"""Declared data model: table schemas, keys, column defaults, vocabularies and constants.

Every value here is domain knowledge that the operators share, so each one is
stated once.  Thresholds, weights and bounds are defaults; operators take them
as parameters.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Declared columns of the seven tables, in declared order.  Fact tables carry a
# surrogate id that source files do not supply.
COMPANY = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("hq_city", T.StringType()),
        T.StructField("hq_state", T.StringType()),
        T.StructField("naics_code", T.StringType()),
        T.StructField("sbti_validated", T.IntegerType()),
        T.StructField("revenue_usd_bn", T.DoubleType()),
        T.StructField("employees", T.LongType()),
        T.StructField("public_listed", T.IntegerType()),
    ]
)

PILLAR_SCORE = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("reporting_year", T.IntegerType(), False),
        T.StructField("pillar_e", T.DoubleType()),
        T.StructField("pillar_s", T.DoubleType()),
        T.StructField("pillar_g", T.DoubleType()),
        T.StructField("composite", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("assurance", T.StringType()),
    ]
)

SCOPE_EMISSIONS = T.StructType(
    [
        T.StructField("em_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("reporting_year", T.IntegerType(), False),
        T.StructField("scope", T.IntegerType(), False),
        T.StructField("co2e_mt_million", T.DoubleType(), False),
        T.StructField("source_disclosure", T.StringType()),
        T.StructField("third_party_verified", T.IntegerType()),
    ]
)

SUPPLIER_AUDIT = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("reporting_year", T.IntegerType(), False),
        T.StructField("pass_rate_pct", T.DoubleType()),
        T.StructField("suppliers_total", T.LongType()),
        T.StructField("suppliers_flagged_high_risk", T.LongType()),
        T.StructField("suppliers_remediated", T.LongType()),
    ]
)

RISK_MATRIX = T.StructType(
    [
        T.StructField("risk_id", T.LongType(), False),
        T.StructField("ticker", T.StringType()),
        T.StructField("reporting_year", T.IntegerType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("risk_type", T.StringType(), False),
        T.StructField("likelihood", T.IntegerType()),
        T.StructField("impact", T.IntegerType()),
        T.StructField("inherent_score", T.IntegerType()),
        T.StructField("residual_score", T.IntegerType()),
        T.StructField("narrative", T.StringType()),
    ]
)

OPPORTUNITY = T.StructType(
    [
        T.StructField("opp_id", T.LongType(), False),
        T.StructField("ticker", T.StringType()),
        T.StructField("risk_id", T.LongType()),
        T.StructField("opp_name", T.StringType(), False),
        T.StructField("impact_class", T.StringType()),
        T.StructField("quantified_value_usd_m", T.DoubleType()),
        T.StructField("quantified_pct_reduction", T.DoubleType()),
        T.StructField("framework_alignment", T.StringType()),
        T.StructField("recommended_action", T.StringType()),
        T.StructField("owner_function", T.StringType()),
    ]
)

SASB_WEIGHTS = T.StructType(
    [
        T.StructField("pillar", T.StringType(), False),
        T.StructField("weight", T.DoubleType(), False),
        T.StructField("rationale", T.StringType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "company": COMPANY,
    "pillar_score": PILLAR_SCORE,
    "scope_emissions": SCOPE_EMISSIONS,
    "supplier_audit": SUPPLIER_AUDIT,
    "risk_matrix": RISK_MATRIX,
    "opportunity": OPPORTUNITY,
    "sasb_weights": SASB_WEIGHTS,
}

# Columns a source file supplies: the declared columns without surrogate ids.
SURROGATE_IDS = {"pillar_score": "score_id", "scope_emissions": "em_id", "supplier_audit": "audit_id"}


# Columns that number the rows of a source without them.
ID_COLUMNS = {**SURROGATE_IDS, "risk_matrix": "risk_id"}


def source_schema(table: str) -> T.StructType:
    """Declared columns of ``table`` as a source file carries them (no surrogate id)."""
    drop = SURROGATE_IDS.get(table)
    return T.StructType([f for f in TABLE_SCHEMAS[table].fields if f.name != drop])


# Defaults of columns that a source file may leave out.
COLUMN_DEFAULTS: dict[str, dict[str, int]] = {
    "company": {"sbti_validated": 0, "public_listed": 1},
    "scope_emissions": {"third_party_verified": 0},
}

# Required (NOT NULL) columns per table.
REQUIRED_COLUMNS: list[tuple[str, str]] = [
    ("company", "ticker"),
    ("company", "name"),
    ("pillar_score", "reporting_year"),
    ("scope_emissions", "reporting_year"),
    ("scope_emissions", "scope"),
    ("scope_emissions", "co2e_mt_million"),
    ("supplier_audit", "reporting_year"),
    ("risk_matrix", "risk_id"),
    ("risk_matrix", "reporting_year"),
    ("risk_matrix", "stage"),
    ("risk_matrix", "risk_type"),
    ("opportunity", "opp_id"),
    ("opportunity", "opp_name"),
    ("sasb_weights", "pillar"),
    ("sasb_weights", "weight"),
]

# Declared primary keys, then the natural keys of the fact tables.
KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("company", ("ticker",)),
    ("risk_matrix", ("risk_id",)),
    ("opportunity", ("opp_id",)),
    ("sasb_weights", ("pillar",)),
    ("scope_emissions", ("ticker", "reporting_year", "scope")),
    ("pillar_score", ("ticker", "reporting_year")),
    ("supplier_audit", ("ticker", "reporting_year")),
]

# Declared references: (child table, child column, parent table, parent column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("pillar_score", "ticker", "company", "ticker"),
    ("scope_emissions", "ticker", "company", "ticker"),
    ("supplier_audit", "ticker", "company", "ticker"),
    ("risk_matrix", "ticker", "company", "ticker"),
    ("opportunity", "ticker", "company", "ticker"),
    ("opportunity", "risk_id", "risk_matrix", "risk_id"),
]

# Emission contracts: allowed scopes and the inclusive reporting-year range.
VALID_SCOPES = (1, 2, 3)
YEAR_MIN = 2015
YEAR_MAX = 2030

# Inclusive ranges of scores and ratings.
SCORE_RANGES: list[tuple[str, str, float, float]] = [
    ("pillar_score", "pillar_e", 0, 100),
    ("pillar_score", "pillar_s", 0, 100),
    ("pillar_score", "pillar_g", 0, 100),
    ("supplier_audit", "pass_rate_pct", 0, 100),
    ("risk_matrix", "likelihood", 1, 5),
    ("risk_matrix", "impact", 1, 5),
]

# Pillar materiality weights (SASB pharmaceutical standard) and their rationale.
PILLAR_WEIGHTS: list[tuple[str, float, str]] = [
    ("E", 0.40, "Energy use and emissions of production weigh most"),
    ("S", 0.35, "Safety of patients and staff comes close behind"),
    ("G", 0.25, "Controls and conduct support the other two"),
]
DEFAULT_WEIGHTS = {pillar: weight for pillar, weight, _ in PILLAR_WEIGHTS}

# Risk scoring thresholds on the 5 x 5 likelihood-by-impact grid.
HOTSPOT_THRESHOLD = 18
ELEVATED_THRESHOLD = 15
SCORE_SCALE_MAX = 25

# Conversion factors from a reported unit to million metric tons of CO2e.
# A null unit means million metric tons.
UNIT_FACTORS: dict[str, float] = {"Mt": 1.0, "kt": 0.001, "t": 0.000001}

# Controlled vocabularies: canonical label -> accepted codes.  A stored value
# matches a label or one of its codes ignoring case and surrounding white space.
RISK_TYPES: dict[str, tuple[str, ...]] = {
    "Environmental": ("env",),
    "Carbon": ("carbon",),
    "Social": ("social",),
    "Governance": ("gov",),
    "Operational": ("op",),
}
ASSURANCE_LEVELS: dict[str, tuple[str, ...]] = {
    "Third-party": (),
    "Management estimate": (),
    "Synthesized": (),
}
IMPACT_CLASSES: dict[str, tuple[str, ...]] = {"High": (), "Medium": (), "Low": ()}
FRAMEWORKS: dict[str, tuple[str, ...]] = {"TCFD": (), "SASB": (), "SBTi": ()}

VOCABULARIES: list[tuple[str, str, dict[str, tuple[str, ...]]]] = [
    ("risk_matrix", "risk_type", RISK_TYPES),
    ("pillar_score", "assurance", ASSURANCE_LEVELS),
    ("opportunity", "impact_class", IMPACT_CLASSES),
    ("opportunity", "framework_alignment", FRAMEWORKS),
]

# Supply-chain stages of the risk matrix and the heat-map column of each.
STAGE_COLUMNS: list[tuple[str, str]] = [
    ("Active Ingredient Synthesis", "active_ingredient_synthesis"),
    ("Cold-Chain Distribution", "cold_chain_distribution"),
    ("Final Delivery", "final_delivery"),
    ("Formulation & Fill", "formulation_fill"),
    ("Ingredient Sourcing", "ingredient_sourcing"),
    ("Packaging", "packaging"),
]
