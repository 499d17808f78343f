"""Column layout, types and vocabularies shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 pitch columns the index keeps, in index order, with their types.
INDEX_COLUMNS: list[tuple[str, T.DataType]] = [
    ("game_date", T.DateType()),
    ("game_year", T.IntegerType()),
    ("game_pk", T.LongType()),
    ("at_bat_number", T.LongType()),
    ("pitch_number", T.IntegerType()),
    ("batter", T.LongType()),
    ("pitcher", T.LongType()),
    ("pitch_type", T.StringType()),
    ("pitch_name", T.StringType()),
    ("description", T.StringType()),
    ("des", T.StringType()),
    ("events", T.StringType()),
    ("balls", T.IntegerType()),
    ("strikes", T.IntegerType()),
    ("inning", T.IntegerType()),
    ("inning_topbot", T.StringType()),
    ("release_speed", T.DoubleType()),
    ("plate_x", T.DoubleType()),
    ("plate_z", T.DoubleType()),
    ("zone", T.IntegerType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("stand", T.StringType()),
    ("p_throws", T.StringType()),
    ("outs_when_up", T.IntegerType()),
    ("release_spin_rate", T.DoubleType()),
    ("release_extension", T.DoubleType()),
    ("hit_distance_sc", T.DoubleType()),
    ("launch_speed", T.DoubleType()),
    ("launch_angle", T.DoubleType()),
    ("home_score", T.IntegerType()),
    ("away_score", T.IntegerType()),
    ("bat_score", T.IntegerType()),
    ("fld_score", T.IntegerType()),
]
INDEX_COLUMN_NAMES = [name for name, _ in INDEX_COLUMNS]

# A file lacking any of these cannot be folded into at-bats.
REQUIRED_COLUMNS = ["game_date", "game_pk", "at_bat_number", "pitch_number",
                    "batter", "pitcher", "inning"]

AT_BAT_KEY = ["game_pk", "at_bat_number"]
BATCH_COLUMN = "source_batch"
# The delivery that landed a row, where a landing folder holds several.
DELIVERY_COLUMN = "delivery"

# The raw delivery layout: batch name plus the 52 columns of a monthly file.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_batch", T.StringType()),
    ("pitch_type", T.StringType()),
    ("game_date", T.TimestampNTZType()),
    ("release_speed", T.DoubleType()),
    ("release_pos_x", T.DoubleType()),
    ("release_pos_z", T.DoubleType()),
    ("player_name", T.StringType()),
    ("batter", T.LongType()),
    ("pitcher", T.LongType()),
    ("events", T.StringType()),
    ("description", T.StringType()),
    ("zone", T.DoubleType()),
    ("des", T.StringType()),
    ("game_type", T.StringType()),
    ("stand", T.StringType()),
    ("p_throws", T.StringType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("balls", T.LongType()),
    ("strikes", T.LongType()),
    ("game_year", T.LongType()),
    ("pfx_x", T.DoubleType()),
    ("pfx_z", T.DoubleType()),
    ("plate_x", T.DoubleType()),
    ("plate_z", T.DoubleType()),
    ("outs_when_up", T.LongType()),
    ("inning", T.LongType()),
    ("inning_topbot", T.StringType()),
    ("hit_distance_sc", T.DoubleType()),
    ("launch_speed", T.DoubleType()),
    ("launch_angle", T.DoubleType()),
    ("release_spin_rate", T.DoubleType()),
    ("release_extension", T.DoubleType()),
    ("game_pk", T.LongType()),
    ("at_bat_number", T.LongType()),
    ("pitch_number", T.LongType()),
    ("pitch_name", T.StringType()),
    ("home_score", T.LongType()),
    ("away_score", T.LongType()),
    ("bat_score", T.LongType()),
    ("fld_score", T.LongType()),
    ("spin_axis", T.DoubleType()),
    ("vx0", T.DoubleType()),
    ("vy0", T.DoubleType()),
    ("vz0", T.DoubleType()),
    ("ax", T.DoubleType()),
    ("ay", T.DoubleType()),
    ("az", T.DoubleType()),
    ("sz_top", T.DoubleType()),
    ("sz_bot", T.DoubleType()),
    ("release_pos_y", T.DoubleType()),
    ("effective_speed", T.DoubleType()),
    ("delta_run_exp", T.DoubleType()),
]
RAW_COLUMN_NAMES = [name for name, _ in RAW_COLUMNS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

PITCH_RECORD = T.StructType([T.StructField(n, t, True) for n, t in INDEX_COLUMNS])
SEQUENCE_PAIR = T.StructType([
    T.StructField("pitch_type", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
])

# Pitch-type codes and their display labels.  The first four are shown as the
# label alone, the others as "Label (CODE)".
PLAIN_PITCH_LABELS = {
    "AB": "Automatic Ball",
    "AS": "Automatic Strike",
    "IN": "Intentional Ball",
    "PO": "Pitchout",
}
CODED_PITCH_LABELS = {
    "CS": "Slow Curve",
    "CH": "Changeup",
    "CU": "Curveball",
    "FC": "Cutter",
    "EP": "Eephus",
    "FO": "Forkball",
    "FA": "Four-Seam Fastball",
    "FF": "Four-Seam Fastball",
    "KN": "Knuckleball",
    "KC": "Knuckle-curve",
    "SC": "Screwball",
    "SI": "Sinker",
    "SL": "Slider",
    "SV": "Slurve",
    "FS": "Splitter",
    "ST": "Sweeper",
}
PITCH_CODES = list(PLAIN_PITCH_LABELS) + list(CODED_PITCH_LABELS)

# Pitch outcomes a search may ask for.
OUTCOMES = [
    "ball", "blocked_ball", "bunt_foul", "bunt_foul_tip", "bunt_miss",
    "called_strike", "foul", "foul_tip", "hit_by_pitch", "hit_into_play",
    "hit_into_play_no_out", "hit_into_play_score", "missed_bunt", "pitchout",
    "swinging_strike", "swinging_strike_blocked",
]

# A searchable pattern holds 1 to this many pitches.
MAX_PATTERN_LENGTH = 10

# Earliest game date a search may start from.
HISTORY_START = "2015-01-01"
