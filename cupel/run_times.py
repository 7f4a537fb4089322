"""Default run times for the named queries.

Models never read the system clock. The run time is always passed as an argument, so reruns and
backfills are deterministic.
"""

from datetime import date, datetime

# Reference time for evaluating reports, ages and deadlines.
AS_OF = datetime(2025, 6, 30, 7)

# The incremental queries load twice: first at this time, then at AS_OF.
FIRST_LOAD = datetime(2025, 5, 1, 7)

# The scheduled run that ingests the API pages fetched since AS_OF.
DAILY_RUN = datetime(2025, 7, 28, 7)

# Classifiers are trained on tickets created before this time and evaluated on later ones.
TRAIN_BEFORE = datetime(2025, 3, 1)

# The first day of the volume forecast.
FORECAST_FROM = date(2025, 6, 2)
