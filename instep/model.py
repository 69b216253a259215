"""Keys and column lists shared by all jobs.

A *household* shares one playback history across its *servers*. A *scope* is one item type on one
server, and is the unit of fetching, pruning and cursor tracking. A *copy* is one item in a scope.
Copies that share a match key within a household form one *title*. The *library* is the table of
all copies. Numeric timestamps are epoch seconds, and a ``watched_date`` of 0 means never played.
"""

MOVIE = "Movie"
EPISODE = "Episode"
ITEM_TYPES = [MOVIE, EPISODE]

HOUSEHOLD_KEY = ["household_id"]
SERVER_KEY = ["household_id", "server"]
SCOPE_KEY = ["household_id", "server", "item_type"]
COPY_KEY = ["household_id", "server", "item_type", "local_id"]
TITLE_KEY = ["household_id", "item_type", "match_key"]
CYCLE_KEY = ["household_id", "cycle_no"]

# One item type across all of a household's servers. Titles are only matched within this key.
HOUSEHOLD_ITEM_TYPE_KEY = ["household_id", "item_type"]

PROVIDERS = ["imdb", "tmdb", "tvdb"]
METADATA_COLUMNS = [
    "name",
    "series_name",
    "season_name",
    "imdb_id",
    "tmdb_id",
    "tvdb_id",
    "runtime",
]

# Playback state columns, always synced between servers as a unit.
PLAYBACK_COLUMNS = [
    "watched_date",
    "watched_progress",
    "watched_position_ticks",
    "is_favorite",
]

LIBRARY_COLUMNS = [*COPY_KEY, *METADATA_COLUMNS, *PLAYBACK_COLUMNS, "last_seen"]
UPDATE_COLUMNS = [*COPY_KEY, "source_server", *PLAYBACK_COLUMNS]
