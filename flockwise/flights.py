"""Flight feature columns used for clustering by the built-in plans and jobs."""

# CSV header names of the 13 features, in the order they appear in point and center vectors.
FEATURE_HEADERS = (
    "DayofYear",
    "DayOfWeek",
    "CRSDepTime",
    "CRSArrTime",
    "DepTime",
    "ArrTime",
    "CRSElapsedTime",
    "ArrDelay",
    "DepDelay",
    "AirTime",
    "Distance",
    "TaxiIn",
    "TaxiOut",
)

FEATURES = tuple(header.lower() for header in FEATURE_HEADERS)
WIDTH = len(FEATURES)

# Columns of an incoming CSV file, in positional order.
DELIVERY_COLUMNS = ("ref", "carrier", *FEATURES, "note")
