"""DuckDB building blocks for the reference SQL that tests compare the jobs with.

The reference SQL restates each job's rules in plain SQL over the raw tables
(registered as views under their names), independently of the Spark code.
Unicode sets (white space, decimal digits) are generated from the Unicode
database at import time rather than listed by hand.
"""

from __future__ import annotations

import sys
import unicodedata

from ..functions.injuries import DAYS_COLUMNS, INJURY_GROUPS, INJURY_RULES
from ..functions.positions import POSITION_GROUPS


def _re2_char(c: str) -> str:
    return "\\x{%x}" % ord(c)


# White space stripped from labels and dates: Python's str.isspace() set.
WS = "[" + "".join(_re2_char(chr(c)) for c in range(sys.maxunicode + 1) if chr(c).isspace()) + "]"

_DIGITS = [chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd" and not (48 <= c <= 57)]
DIGITS_FROM = "".join(_DIGITS)
DIGITS_TO = "".join(str(unicodedata.decimal(d)) for d in _DIGITS)


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


SEASON_SHAPE = f"^([0-9]{{2}}|[0-9]{{4}})(?:{WS}*/{WS}*([0-9]{{2}}|[0-9]{{4}}))?$"


def season_ctes(name: str, source: str, columns: str = "*") -> str:
    """CTEs ``{name}_t`` .. ``{name}`` adding season_id to ``source``."""
    return f"""
{name}_t AS (SELECT {columns}, translate({strip('season_name')}, {lit(DIGITS_FROM)}, {lit(DIGITS_TO)}) AS _t FROM {source}),
{name}_h AS (SELECT *, regexp_extract(_t, {lit(SEASON_SHAPE)}, 1) AS _l, regexp_extract(_t, {lit(SEASON_SHAPE)}, 2) AS _r FROM {name}_t),
{name} AS (SELECT * EXCLUDE (_t, _l, _r), CAST(CASE
    WHEN _l = '' THEN NULL
    WHEN length(_l) = 4 THEN CAST(_l AS INT)
    WHEN length(_r) = 4 THEN CAST(_r AS INT) - CAST(_r AS INT) % 100 + CAST(_l AS INT)
         - CASE WHEN CAST(_l AS INT) > CAST(_r AS INT) % 100 THEN 100 ELSE 0 END
    WHEN CAST(_l AS INT) <= 49 THEN 2000 + CAST(_l AS INT)
    ELSE 1900 + CAST(_l AS INT) END AS INT) AS season_id FROM {name}_h)"""


def iso_date(expr: str) -> str:
    pattern = f"(?s)^{WS}*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:[ T].*)?{WS}*$"
    return f"CAST(try_strptime(NULLIF(regexp_extract({expr}, {lit(pattern)}, 1), ''), '%Y-%m-%d') AS DATE)"


def nan_null(expr: str) -> str:
    return f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"


def normalized(expr: str) -> str:
    # Full Unicode lower case: capital I with dot above lowers to two code points.
    return strip(f"lower(replace({expr}, '\u0130', 'i\u0307'))")


def injury_group(expr: str) -> str:
    branches = []
    for group, words in INJURY_RULES:
        test = " OR ".join(f"contains({expr}, {lit(w)})" for w in words)
        branches.append(f"WHEN {test} THEN {lit(group)}")
    return f"(CASE {' '.join(branches)} ELSE 'unknown' END)"


def position_group(expr: str) -> str:
    pairs = " ".join(f"WHEN {lit(k)} THEN {lit(v)}" for k, v in POSITION_GROUPS.items())
    return f"(CASE {expr} {pairs} END)"


COUNTERS = "nb_in_group, nb_on_pitch, goals, assists, subed_in, subed_out, yellow_cards, goals_conceded"
_SUMS = ", ".join(
    f"COALESCE(SUM({c}), 0){'::DOUBLE' if c == 'goals' else '::BIGINT'} AS {c}" for c in COUNTERS.split(", ")
)
_WIDE = ", ".join(
    f"COALESCE(SUM(CASE WHEN injury_group = {lit(g)} THEN total_days_missed END), 0)::DOUBLE AS days_missed_{g}"
    for g in INJURY_GROUPS
)
_TOTAL = " + ".join(DAYS_COLUMNS)
_DAYS_FILLED = ", ".join(f"COALESCE(w.{c}, 0)::DOUBLE AS {c}" for c in DAYS_COLUMNS)

# Stage by stage, the feature build as CTEs; later queries select from them.
FEATURE_CTES = "WITH " + ",".join(
    [
        season_ctes("inj_s", "player_injuries"),
        season_ctes("perf_s", "player_performances"),
        f"""
spells AS (SELECT player_id, season_id, injury_reason, {injury_group(normalized('injury_reason'))} AS injury_group,
    {iso_date('from_date')} AS from_date, {iso_date('end_date')} AS end_date, days_missed
  FROM inj_s WHERE days_missed <= 365 AND season_id BETWEEN 2000 AND 2025
    AND {iso_date('from_date')} BETWEEN DATE '2000-01-01' AND DATE '2025-12-31'),
perf AS (SELECT player_id, season_id, nb_in_group, nb_on_pitch, COALESCE({nan_null('goals')}, 0) AS goals,
    assists, subed_in, subed_out, yellow_cards, goals_conceded
  FROM perf_s WHERE nb_on_pitch > 0 AND season_id BETWEEN 2000 AND 2025),
profiles AS (SELECT player_id, {iso_date('date_of_birth')} AS date_of_birth, position,
    {position_group('position')} AS position_group,
    CASE WHEN {nan_null('height')} <> 0 THEN {nan_null('height')} END AS height FROM player_profiles),
sums AS (SELECT player_id, season_id, {_SUMS} FROM perf GROUP BY player_id, season_id),
panel AS (SELECT s.player_id, s.season_id, {', '.join('s.' + c for c in COUNTERS.split(', '))},
    p.position_group, p.height, CAST(s.season_id - year(p.date_of_birth) AS INT) AS age,
    p.player_id IS NOT NULL AS has_profile
  FROM sums s LEFT JOIN profiles p ON s.player_id = p.player_id),
group_days AS (SELECT player_id, season_id, injury_group, COUNT(*) AS injuries_count,
    SUM(days_missed) AS total_days_missed FROM spells GROUP BY ALL HAVING SUM(days_missed) <= 365),
wide AS (SELECT player_id, season_id, {_WIDE} FROM group_days GROUP BY player_id, season_id),
height_medians AS (SELECT position_group, COUNT(*) AS rows, median(height)::DOUBLE AS median_height
  FROM panel WHERE position_group IS NOT NULL AND height IS NOT NULL GROUP BY position_group),
filled AS (SELECT p.* EXCLUDE (height), COALESCE(p.height, m.median_height) AS height
  FROM panel p LEFT JOIN height_medians m ON p.position_group = m.position_group),
eligible AS (SELECT * FROM filled WHERE position_group IS NOT NULL AND height IS NOT NULL),
age_median AS (SELECT COUNT(age) AS rows, median(age)::DOUBLE AS median_age FROM eligible),
features_all AS (SELECT e.player_id, e.season_id, {', '.join('e.' + c for c in COUNTERS.split(', '))},
    e.position_group, e.height, COALESCE(e.age::DOUBLE, (SELECT median_age FROM age_median)) AS age,
    {_DAYS_FILLED}
  FROM eligible e LEFT JOIN wide w ON e.player_id = w.player_id AND e.season_id = w.season_id),
features AS (SELECT *, {_TOTAL} AS total_days_missed FROM features_all WHERE {_TOTAL} <= 365),
next_rows AS (SELECT *, lead(season_id) OVER (PARTITION BY player_id ORDER BY season_id) AS _next_season,
    lead(total_days_missed) OVER (PARTITION BY player_id ORDER BY season_id) AS _next_days FROM features),
training AS (SELECT * EXCLUDE (_next_season, _next_days), _next_days AS next_season_days,
    CASE WHEN _next_days > -1 THEN ln(1 + _next_days) END AS log_next_season_days,
    CASE WHEN season_id <= 2018 THEN 'train' WHEN season_id <= 2021 THEN 'validation' ELSE 'test' END AS split
  FROM next_rows WHERE _next_season = season_id + 1)
""",
    ]
)


def feature_sql(select: str) -> str:
    """A query over the feature-build CTEs."""
    return FEATURE_CTES + select
