"""Declared schemas of the stored tables and a reader that applies them.

Each table is one Parquet dataset under a data folder.  Reading selects the
declared columns in declared order, so scans read only what the schema names
and later column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Player x fixture facts as delivered by the weekly round files.
GW_ROWS_DDL = """
element bigint, player string, season string, gw int, fixture bigint,
kickoff_time string, team string, opponent_team string, was_home boolean,
position int, minutes int, total_points int, goals_scored int, assists int,
clean_sheets int, goals_conceded int, own_goals int, penalties_saved int,
penalties_missed int, yellow_cards int, red_cards int, saves int, bonus int,
bps int, influence double, creativity double, threat double, ict_index double,
value int, selected bigint, transfers_in bigint, transfers_out bigint,
transfers_balance bigint, team_h_score int, team_a_score int, xg double,
xa double, shots_total int, key_passes int, loaded_at timestamp_ntz
"""

SQUAD_PLAYERS_DDL = """
element bigint, season string, first_name string, second_name string,
web_name string, team_code bigint, element_type int, now_cost int,
chance_of_playing_next_round string
"""

CLUBS_DDL = "club_code bigint, name string, short_name string, league_id int, founded int"

FIXTURE_LIST_DDL = """
fixture_id bigint, season string, event int, kickoff_time string, team_h bigint,
team_a bigint, team_h_score int, team_a_score int, finished boolean, league_id int
"""

CLUB_VALUES_DDL = "name string, value_text string, season string"

NAME_LINKS_DDL = """
kind string, season string, source_name string, target_name string,
entered_at timestamp_ntz
"""

PAST_SEASONS_DDL = """
element_code bigint, season_name string, start_cost int, end_cost int,
total_points int, minutes int, goals_scored int, assists int, clean_sheets int,
bonus int, influence double, creativity double, threat double, ict_index double,
ea_index int, id int, season int
"""

VALUE_PAGES_DDL = "page_id bigint, url string, fetched_at timestamp_ntz, html string"

STAT_PAGES_DDL = "page_id bigint, url string, fetched_at timestamp_ntz, html string"

LOG_PAGES_DDL = "page_id bigint, url string, fetched_at timestamp_ntz, html string"

SITE_INDEX_DDL = "page_id bigint, url string, fetched_at timestamp_ntz, html string"

OUTSIDE_NAMES_DDL = "name_id bigint, season string, name string"

SITE_PLAYERS_DDL = "site_code string, element bigint"

AVAILABILITY_NOTES_DDL = "element bigint, season string, noted_at timestamp_ntz, chance string"

SCHEMAS = {
    "gw_rows": GW_ROWS_DDL,
    "late_rows": GW_ROWS_DDL,
    "availability_notes": AVAILABILITY_NOTES_DDL,
    "squad_players": SQUAD_PLAYERS_DDL,
    "clubs": CLUBS_DDL,
    "fixture_list": FIXTURE_LIST_DDL,
    "club_values": CLUB_VALUES_DDL,
    "name_links": NAME_LINKS_DDL,
    "past_seasons": PAST_SEASONS_DDL,
    "stat_pages": STAT_PAGES_DDL,
    "value_pages": VALUE_PAGES_DDL,
    "log_pages": LOG_PAGES_DDL,
    "site_index": SITE_INDEX_DDL,
    "outside_names": OUTSIDE_NAMES_DDL,
    "site_players": SITE_PLAYERS_DDL,
}


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def ddl_schema(ddl: str) -> T.StructType:
    """StructType of a flat ``name type, ...`` column list."""
    fields = []
    for part in ddl.replace("\n", " ").split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def schema_of(name: str) -> T.StructType:
    """The declared StructType of a stored table."""
    return ddl_schema(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema.

    Every file gives the declared columns it has, by name, whatever the layout
    of the other files; columns that a file lacks are null for its rows.
    """
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
