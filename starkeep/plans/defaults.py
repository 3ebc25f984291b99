"""Default versions and timestamps for the queries that run on a Parquet folder.

The jobs themselves do not use these defaults: they read the run log or take arguments.
"""

from datetime import datetime

# The version and time up to which the folder's history tables are synced.
LAST_SYNC_VERSION = 5_000_000_000
LAST_SYNC_TIME = datetime(2024, 11, 2, 2)

# The snapshot time of the folder's source tables.
SNAPSHOT_TIME = datetime(2024, 11, 4)

# The as-of time for looking up fixed attributes and constant prices.
BASE_INSTANT = datetime(2024, 1, 1)
