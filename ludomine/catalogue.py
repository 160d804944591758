"""Game catalogue schema, column groups and analyst-defined cleaning rules."""

from __future__ import annotations

from ludomine.operators.cleaning import ColumnRule

ID_COLUMN = "game_id"
RATING = "rating"
FAMILY_COLUMN = "family_name"

CATEGORY_PREFIX = "cat_"
RANK_PREFIX = "rank_"
COUNT_PREFIX = "num_"
CATEGORIES = (
    "strategy",
    "family",
    "social",
    "conflict",
    "abstract",
    "story",
    "children",
    "postal",
)

COLUMN_TYPES = {
    ID_COLUMN: "bigint",
    "game_name": "string",
    "description": "string",
    "year_published": "int",
    "game_weight": "double",
    "com_weight": "double",
    "min_players": "int",
    "max_players": "int",
    "com_age_rec": "double",
    "language_ease": "double",
    "best_players": "int",
    "good_players": "string",
    "num_owned": "bigint",
    "num_want": "bigint",
    "num_wish": "bigint",
    "num_weight_votes": "bigint",
    "mfg_playtime": "int",
    "com_min_playtime": "int",
    "com_max_playtime": "int",
    "mfg_age_rec": "int",
    "num_user_ratings": "bigint",
    "num_comments": "bigint",
    "num_alternates": "bigint",
    "num_expansions": "bigint",
    "num_implementations": "bigint",
    "is_reimplementation": "int",
    FAMILY_COLUMN: "string",
    "crowdfunded": "int",
    "image_path": "string",
    **{RANK_PREFIX + category: "int" for category in CATEGORIES},
    **{CATEGORY_PREFIX + category: "int" for category in CATEGORIES},
    RATING: "string",
}

TEXT_COLUMNS = tuple(
    name for name, dtype in COLUMN_TYPES.items() if dtype == "string" and name != RATING
)
NUMERIC_COLUMNS = tuple(
    name
    for name, dtype in COLUMN_TYPES.items()
    if dtype != "string" and name != ID_COLUMN
)
FLAG_COLUMNS = (
    "is_reimplementation",
    "crowdfunded",
    *(CATEGORY_PREFIX + category for category in CATEGORIES),
)
MEASURE_COLUMNS = tuple(
    name
    for name in NUMERIC_COLUMNS
    if name not in FLAG_COLUMNS and not name.startswith(RANK_PREFIX)
)

# Lineage columns added by the load and merge jobs. Readers drop them.
LINEAGE_COLUMNS = (
    "file",
    "file_id",
    "record_no",
    "line_no",
    "row_id",
    "source_name",
    "n_versions",
)

# Header aliases used in exports, in order of preference.
RATING_HEADERS = (RATING, "RatingClass", "rating_class")
HEADER_ALIASES = {
    "game_name": ("name",),
    FAMILY_COLUMN: ("family",),
    "crowdfunded": ("kickstarted",),
}

# Rules for sentinel values and outliers; `marked` adds a missing-value indicator column.
CLEANING_RULES = (
    ColumnRule("min_players", unknown=0),
    ColumnRule("max_players", unknown=0, recode=(999, 20)),
    ColumnRule("game_weight", unknown=0, marked=True),
    ColumnRule("mfg_playtime", unknown=0, cap=1440, marked=True),
    ColumnRule("com_age_rec", marked=True),
)
MEDIAN_IMPUTED_COLUMNS = tuple(rule.name for rule in CLEANING_RULES)

# Dropped from the prepared table: too many missing values, or nearly identical to a retained column.
SPARSE_COLUMNS = ("language_ease",)
REDUNDANT_COLUMNS = (
    "num_user_ratings",
    "num_want",
    "num_weight_votes",
    "com_min_playtime",
    "com_max_playtime",
    "com_weight",
)

# Variables covered by the summary statistics and the daily profile.
KEY_VARIABLES = (
    "year_published",
    "game_weight",
    "min_players",
    "max_players",
    "com_age_rec",
    "num_owned",
    "num_want",
    "num_wish",
    "num_user_ratings",
    "mfg_playtime",
)

# Default regression targets in order of preference, and the counts that are predicted on a log scale.
REGRESSION_TARGETS = ("num_owned", "game_weight")
LOG_TARGETS = ("num_owned", "num_wish", "num_want", "num_user_ratings", "num_comments")
