"""Default forecast periods. They end before the extract does, so actuals are available."""

from datetime import date

TRAINING_CUTOFF = date(2024, 1, 1)
FORECAST_END_DATE = date(2024, 5, 31)
FIRST_FORECAST_MONTH = date(2024, 3, 1)
