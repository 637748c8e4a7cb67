"""Input and output table schemas, and the domain constants shared by all jobs.

A *period* is ``year * 10 + semester``. A *series* is keyed by zone, property type and condition.
A *quotation* is the price range, per square metre, of a series in a period.
"""

SERIES_KEY = ("zone_id", "type_code", "cond")
OBSERVATION_COLUMNS = (*SERIES_KEY, "period", "province", "band")
CATEGORIES = ("province", "band", "type_code", "cond")
ZONE_DESCRIPTION_COLUMNS = ("town", "zone_code", "band", "zone_name")
ESTIMATE_COLUMNS = ("est_min", "est_mid", "est_max")

# Placeholder for a missing category. It collides with a real province code, so the two are merged.
UNKNOWN = "NA"

# Quoted property conditions, from best to worst.
CONDITIONS = ("OTTIMO", "NORMALE", "SCADENTE")
DEFAULT_CONDITION = "NORMALE"

# Maximum age, in periods, of a quotation used for an estimate.
MAX_LAG_GAP = 4

QUOTATIONS = """
    src_row bigint, year int, semester int, period int, province string, town_code string,
    town string, band string, zone_code string, zone_id string, type_code string,
    type_name string, cond string, sale_min double, sale_max double, rent_min double,
    rent_max double"""

ZONE_SNAPSHOTS = """
    year int, semester int, period int, province string, town_code string, town string,
    band string, zone_code string, zone_id string, zone_name string"""

RELEASE_FILES = """
    file_id bigint, delivery_id bigint, file_name string, banner_line string,
    header_line string"""

RELEASE_LINES = "line_id bigint, file_id bigint, line_text string"

UPDATE_FILES = """
    file_id bigint, delivery_id bigint, update_no bigint, file_name string, banner_line string,
    header_line string"""

VALUATION_REQUESTS = """
    request_id bigint, portfolio_id bigint, requested_at timestamp_ntz, town string,
    zone_code string, type_query string, cond string, area double"""

APP_SELECTIONS = """
    selection_id bigint, selected_at timestamp_ntz, town string, zone_code string,
    type_name string, cond string, area double"""

MODEL_NODES = """
    node_id bigint, model_name string, tree_no int, is_root boolean, is_leaf boolean,
    feature string, threshold double, left_values array<string>, right_values array<string>,
    missing_left boolean, left_id bigint, right_id bigint, leaf_value double"""

ESTIMATES = """
    town string, zone_code string, zone_id string, band string, type_code string,
    type_name string, cond string, est_min double, est_mid double, est_max double,
    last_period string, last_min double, last_max double"""

VALUATIONS = """
    request_id bigint, status string, zone_id string, band string, type_code string,
    type_name string, cond_requested string, cond_used string, target_period string,
    last_period string, last_min double, last_max double, est_min double, est_mid double,
    est_max double, area double, value_min double, value_mid double, value_max double,
    portfolio_id bigint"""

ZONE_DIRECTORY = (
    "town string, zone_code string, band string, zone_name string, zone_id string"
)

MANIFEST = (
    "target_period string, last_period string, build_date date, n_estimates bigint"
)

INPUT_TABLES = {
    "quotations": QUOTATIONS,
    "zone_snapshots": ZONE_SNAPSHOTS,
    "release_files": RELEASE_FILES,
    "release_lines": RELEASE_LINES,
    "update_files": UPDATE_FILES,
    "update_lines": RELEASE_LINES,
    "valuation_requests": VALUATION_REQUESTS,
    "app_selections": APP_SELECTIONS,
    "model_nodes": MODEL_NODES,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of one of the DDL schema strings in this module."""
    return [column.split()[0] for column in schema.split(",")]
