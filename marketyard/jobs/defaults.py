"""Default job timestamps. They are fixed so that runs are reproducible; scheduled runs pass their own."""

from datetime import datetime

# When the extract was taken, and when the following month of feeds is processed.
EXTRACT_TIME = datetime(2019, 3, 1)
RUN_TIME = datetime(2019, 4, 1)
