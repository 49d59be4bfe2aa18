"""The values the jobs filter on and the model parameters, in one place.

Texts compare exactly (case, spaces and Unicode as written here).
"""

# Mortality: the country whose totals are reported (also the hot key of both sources),
# the sex and age-band texts, and the years the yearly questions ask about.
HOT_COUNTRY = "Russian Federation"
FEMALE = "female"
MALE = "male"
OLDEST_AGE_BAND = "75+ years"
YOUNG_AGE_BAND = "15-24 years"
RATE_YEAR = 2009
YOUNG_FEMALE_YEAR = 2010
TOP_COUNTRIES = 10

# Movie listings: genre lists matched as a whole, the years and the rating threshold.
DRAMA = "Drama"
ACTION = "Action"
ACTION_DRAMA_SCIFI = "Action; Drama; Sci-Fi"
RECENT_YEAR = 2020
GENRE_SUM_YEAR = 2019
HIGH_RATING = 8.0
NAME_PREFIX_A = "A"
NAME_PREFIX_THE = "The"
TOP_RATING_VALUES = 20

# Vehicle ratings: the make, the premium fuel code, engine and consumption thresholds
# (litres, L/100 km), the engine-size range and the cylinder count asked about.
BMW = "BMW"
PREMIUM_FUEL = "Z"
SMALL_ENGINE_LITRES = 1.5
LOW_CONSUMPTION = 7.0
ENGINE_RANGE = (2.0, 4.0)
FOUR_CYLINDERS = 4
SAMPLE_ROWS = 10
LOWEST_PER_CLASS = 3

# Models: split seed and held-out shares, cluster seed, forest size.
SPLIT_SEED = 11
LINE_TEST_SHARE = 0.25
FOREST_TEST_SHARE = 0.2
CLUSTER_SEED = 1
FOREST_TREES = 20
FOREST_DEPTH = 5
FOREST_BINS = 523
