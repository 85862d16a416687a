"""Labels and default parameters shared by all jobs."""

from datetime import date

# The two catch-all options: minor choices, and "don't know / no answer".
OTHER = "Otro"
UNDECIDED = "Ns/Nc"
CATCH_ALL = (OTHER, UNDECIDED)

# Races of this kind compare parties; every other kind compares candidates.
PARTY_KIND = "party"

# Default report date. Jobs never read the system clock, so every run is reproducible.
AS_OF = date(2024, 5, 20)
PREVIOUS_REPORT = date(2024, 5, 13)

# Date and label of the optional main chart marker for the day the candidates were selected.
MARKER_DATE = date(2023, 11, 10)
MARKER_LABEL = "Definición de\ncandidatos"

# Random walk concentration: higher means smaller daily changes. At 5000, a 50% share moves about 0.7 points a day.
CONCENTRATION = 5000

# The quantiles that bound a 95% interval.
INTERVAL = (0.025, 0.975)

# Number of random draws per race and day, and of full simulated paths per race.
N_DRAWS = 1000
N_PATHS = 1000
