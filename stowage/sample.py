"""Settings for the sample dealership dataset, used as defaults by the predefined jobs.

The keys are publicly known and provide no security. The CLI never falls back to these defaults: it
reads keys from the environment and the report time from the system clock.
"""

from datetime import datetime

AS_OF = datetime(2025, 3, 10)
SECRET_KEY = bytes(range(32))
NEXT_SECRET_KEY = bytes(range(32, 64))
