"""Customer trial schemas: each customer's group and segment, plus sales and satisfaction before and after the trial."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lacuna.operators.constraints import Constraints

CUSTOMER_FEATURES = ["group_name", "customer_segment"]
MEASURES = [
    "sales_before",
    "sales_after",
    "customer_satisfaction_before",
    "customer_satisfaction_after",
]
RESULT_FEATURES = [*MEASURES, "purchase_made"]
FEATURES = [*CUSTOMER_FEATURES, *RESULT_FEATURES]
TEXT_FEATURES = [name for name in FEATURES if name not in MEASURES]

# Maps each feature to its header in the customer CSV files.
CSV_HEADERS = {name: name.title() for name in FEATURES} | {"group_name": "Group"}

RECORD_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in MEASURES else StringType())
        for name in FEATURES
    ]
)

CUSTOMERS = "customers"
RESULTS = "intervention_results"
METHODS = "imputation_methods"
IMPUTED = "imputed_intervention_results"

RAW_TABLES = {
    CUSTOMERS: ["customer_id", *CUSTOMER_FEATURES],
    RESULTS: ["result_id", "customer_id", *RESULT_FEATURES],
}

# Parent tables are listed before the child tables that reference them.
CONSTRAINTS = {
    CUSTOMERS: Constraints("customer_id"),
    RESULTS: Constraints("result_id", foreign_keys={"customer_id": CUSTOMERS}),
    METHODS: Constraints("method_id", unique=("method_name",)),
    IMPUTED: Constraints(
        "imputed_result_id",
        foreign_keys={"method_id": METHODS, "customer_id": CUSTOMERS},
    ),
}

# Staging tables that hold each table's rows before constraint validation.
STAGED_NAMES = {
    CUSTOMERS: "staged_customers",
    RESULTS: "staged_results",
    METHODS: "imputation_methods",
    IMPUTED: "staged_imputed",
}
