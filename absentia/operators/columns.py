"""Column names shared by the feature jobs."""

from ..functions.injuries import DAYS_COLUMNS

KEYS = ("player_id", "season_id")

# Appearance counters summed per player and season.
COUNTERS = (
    "nb_in_group",
    "nb_on_pitch",
    "goals",
    "assists",
    "subed_in",
    "subed_out",
    "yellow_cards",
    "goals_conceded",
)

# The 25 columns of the feature table, in order.
FEATURE_COLUMNS = (
    KEYS + COUNTERS + ("position_group", "height", "age") + DAYS_COLUMNS + ("total_days_missed",)
)

# Numeric feature columns used for profiling (counters, body, injury days).
NUMERIC_FEATURES = COUNTERS + ("height", "age") + DAYS_COLUMNS + ("total_days_missed",)

LABEL = "next_season_days"
LOG_LABEL = "log_next_season_days"

TRAINING_COLUMNS = FEATURE_COLUMNS + (LABEL, LOG_LABEL, "split")

# Columns correlated against each other and the log label.
CORRELATION_COLUMNS = (
    "nb_in_group",
    "nb_on_pitch",
    "subed_in",
    "subed_out",
    "goals",
    "assists",
    "yellow_cards",
    "goals_conceded",
    "height",
    "age",
) + DAYS_COLUMNS + ("total_days_missed", LOG_LABEL)
