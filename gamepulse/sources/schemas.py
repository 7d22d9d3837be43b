"""Declared schemas of the game tables and the three lookups.

Each table is described once, here: column names and Spark types in
declared order, which columns are required (declared NOT NULL), column
defaults, the key, and the references to parent tables.  Readers pass the
declared schema to Spark so nothing is inferred, and the quality and
profiling jobs read their rules from the same place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
STRING = T.StringType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child points to ``parent.parent_column``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    required: frozenset[str]
    defaults: dict[str, str] = field(default_factory=dict)
    references: tuple[Reference, ...] = ()
    # Column whose UTC date partitions the stored table, for fact tables.
    time_column: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


def _spec(name, columns, key, required, **kw) -> TableSpec:
    return TableSpec(name=name, columns=tuple(columns), key=tuple(key),
                     required=frozenset(required), **kw)


PLAYERS = _spec(
    "players",
    [("player_id", LONG), ("created_at_utc", TS), ("country_code", STRING),
     ("platform", STRING), ("device_model", STRING), ("os_version", STRING),
     ("acquisition_channel", STRING), ("acquisition_campaign", STRING),
     ("language_code", STRING), ("time_zone", STRING)],
    key=["player_id"],
    required=["player_id", "created_at_utc", "country_code", "platform"],
    time_column="created_at_utc",
)

TEAMS = _spec(
    "teams",
    [("team_id", LONG), ("created_at_utc", TS), ("disbanded_at_utc", TS),
     ("tier_level", LONG), ("max_members", LONG)],
    key=["team_id"],
    required=["team_id", "created_at_utc", "tier_level", "max_members"],
)

TEAM_MEMBERSHIPS = _spec(
    "team_memberships",
    [("membership_id", LONG), ("player_id", LONG), ("team_id", LONG),
     ("joined_at_utc", TS), ("left_at_utc", TS), ("is_leader", BOOL)],
    key=["membership_id"],
    required=["membership_id", "player_id", "team_id", "joined_at_utc", "is_leader"],
    defaults={"is_leader": "false"},
    references=(Reference("player_id", "players", "player_id"),
                Reference("team_id", "teams", "team_id")),
)

PLAY_SESSIONS = _spec(
    "play_sessions",
    [("session_id", LONG), ("player_id", LONG), ("session_start_utc", TS),
     ("session_end_utc", TS), ("duration_sec", LONG), ("client_version", STRING),
     ("build_number", STRING), ("country_code", STRING), ("platform", STRING),
     ("entry_point", STRING), ("season_id", LONG)],
    key=["session_id"],
    required=["session_id", "player_id", "session_start_utc"],
    references=(Reference("player_id", "players", "player_id"),),
    time_column="session_start_utc",
)

GAME_EVENTS = _spec(
    "game_events",
    [("event_id", LONG), ("player_id", LONG), ("session_id", LONG),
     ("event_time_utc", TS), ("event_type", STRING), ("game_mode", STRING),
     ("match_outcome", STRING), ("level", LONG), ("match_id", LONG),
     ("soft_delta", LONG), ("soft_currency_purchased", LONG), ("hard_delta", LONG),
     ("metadata_json", STRING), ("received_at_utc", TS)],
    key=["event_id"],
    required=["event_id", "player_id", "event_time_utc", "event_type", "received_at_utc"],
    references=(Reference("player_id", "players", "player_id"),
                Reference("session_id", "play_sessions", "session_id")),
    time_column="event_time_utc",
)

PURCHASES = _spec(
    "purchases",
    [("purchase_id", LONG), ("player_id", LONG), ("session_id", LONG),
     ("purchase_time_utc", TS), ("product_id", STRING), ("product_type", STRING),
     ("currency_code", STRING), ("price_local", LONG), ("price_eur", LONG),
     ("quantity", LONG), ("grants_soft_amount", LONG), ("grants_hard_amount", LONG),
     ("platform", STRING), ("country_code", STRING)],
    key=["purchase_id"],
    required=["purchase_id", "player_id", "purchase_time_utc", "product_id",
              "product_type", "currency_code", "price_local", "price_eur", "quantity"],
    defaults={"quantity": "1"},
    references=(Reference("player_id", "players", "player_id"),
                Reference("session_id", "play_sessions", "session_id")),
    time_column="purchase_time_utc",
)

EXPERIMENT_ASSIGNMENTS = _spec(
    "experiment_assignments",
    [("experiment_name", STRING), ("player_id", LONG), ("variant", STRING),
     ("assigned_at_utc", TS)],
    key=["experiment_name", "player_id"],
    required=["experiment_name", "player_id", "variant", "assigned_at_utc"],
    references=(Reference("player_id", "players", "player_id"),),
)

PRODUCT_CATALOGUE = _spec(
    "product_catalogue",
    [("product_id", STRING), ("product_type", STRING), ("price_eur", LONG),
     ("grants_soft_amount", LONG), ("grants_hard_amount", LONG), ("is_active", BOOL)],
    key=["product_id"],
    required=["product_id", "product_type", "price_eur", "grants_soft_amount",
              "grants_hard_amount", "is_active"],
)

CLIENT_RELEASES = _spec(
    "client_releases",
    [("client_version", STRING), ("released_at_utc", TS), ("build_number", STRING)],
    key=["client_version"],
    required=["client_version", "released_at_utc", "build_number"],
)

EXPERIMENT_VARIANTS = _spec(
    "experiment_variants",
    [("experiment_name", STRING), ("variant", STRING), ("weight_pct", LONG),
     ("starts_at_utc", TS)],
    key=["experiment_name", "variant"],
    required=["experiment_name", "variant", "weight_pct", "starts_at_utc"],
)

# The seven telemetry tables, parents before children.
GAME_TABLES: tuple[TableSpec, ...] = (
    PLAYERS, TEAMS, TEAM_MEMBERSHIPS, PLAY_SESSIONS, GAME_EVENTS, PURCHASES,
    EXPERIMENT_ASSIGNMENTS,
)
LOOKUP_TABLES: tuple[TableSpec, ...] = (PRODUCT_CATALOGUE, CLIENT_RELEASES, EXPERIMENT_VARIANTS)
ALL_TABLES: tuple[TableSpec, ...] = GAME_TABLES + LOOKUP_TABLES
SPECS: dict[str, TableSpec] = {s.name: s for s in ALL_TABLES}


DOUBLE = T.DoubleType()

# Published KPI tables.
DAU_DAILY = _spec("dau_daily", [("day", STRING), ("dau", LONG)], key=["day"], required=["day"])
WAU_WEEKLY = _spec("wau_weekly", [("week", STRING), ("wau", LONG)], key=["week"], required=["week"])
MAU_MONTHLY = _spec("mau_monthly", [("month", STRING), ("mau", LONG)], key=["month"],
                    required=["month"])
REVENUE_DAILY = _spec("revenue_daily", [("day", STRING), ("revenue_eur", DOUBLE)], key=["day"],
                      required=["day"])
AB_RETENTION = _spec(
    "ab_retention",
    [("experiment_name", STRING), ("variant", STRING), ("cohort_first_day", STRING),
     ("cohort_size", LONG), ("day1_active", LONG), ("day7_active", LONG), ("day30_active", LONG),
     ("d1_retention", DOUBLE), ("d7_retention", DOUBLE), ("d30_retention", DOUBLE)],
    key=["experiment_name", "variant", "cohort_first_day"],
    required=["experiment_name", "variant", "cohort_first_day"])
KPI_TABLES: tuple[TableSpec, ...] = (DAU_DAILY, WAU_WEEKLY, MAU_MONTHLY, REVENUE_DAILY, AB_RETENTION)
# Dashboard data built from the KPI tables.
MAU_WITH_MONTH_NAME = _spec("mau_with_month_name",
                            [("month", STRING), ("mau", LONG), ("month_name", STRING)],
                            key=["month"], required=["month"])
VARIANT_D1_SUMMARY = _spec("variant_d1_summary",
                           [("variant", STRING), ("avg_d1_retention", DOUBLE)],
                           key=["variant"], required=["variant"])
DASHBOARD_CHART_SERIES = _spec(
    "dashboard_chart_series",
    [("chart", STRING), ("position", LONG), ("category", STRING), ("value", DOUBLE)],
    key=["chart", "position"], required=["chart", "position"])
DASHBOARD_TABLES: tuple[TableSpec, ...] = (MAU_WITH_MONTH_NAME, VARIANT_D1_SUMMARY,
                                           DASHBOARD_CHART_SERIES)
# Every published version of the KPI tables and where its rows lie.
KPI_PUBLISH_HISTORY = _spec(
    "kpi_publish_history",
    [("table_name", STRING), ("version", LONG), ("run_time_utc", TS), ("row_count", LONG),
     ("changed_rows", LONG), ("is_current", BOOL), ("folder", STRING)],
    key=["table_name", "version"], required=["table_name", "version", "run_time_utc"])
RESULT_SPECS: dict[str, TableSpec] = {
    s.name: s for s in (*KPI_TABLES, *DASHBOARD_TABLES, KPI_PUBLISH_HISTORY)}


def spec_of(name: str) -> TableSpec:
    """The declared spec of a game, lookup or published KPI table."""
    spec = SPECS.get(name) or RESULT_SPECS.get(name)
    if spec is None:
        raise KeyError(f"no declared table named {name!r}")
    return spec
