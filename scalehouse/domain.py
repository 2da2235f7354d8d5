"""Business constants for the fleet of scales: valid codes, lookups and thresholds."""

# Known sites: site id -> (site name, region).
SITES = {
    "SITE_A": ("Charlotte Plant", "Southeast"),
    "SITE_B": ("Atlanta Facility", "Southeast"),
    "SITE_C": ("Houston Depot", "South"),
    "SITE_D": ("Nashville Hub", "Southeast"),
}

# Material code -> reporting category.
MATERIAL_CATEGORIES = {
    "STEEL_COIL": "Ferrous Metal",
    "ALUMINUM_BILLET": "Non-Ferrous Metal",
    "COPPER_WIRE": "Non-Ferrous Metal",
    "PLASTIC_PELLET": "Polymer",
    "RUBBER_BLOCK": "Elastomer",
}

# Default region or category for sites and materials not listed above.
UNKNOWN = "Unknown"

# Scale number (the NN of SCL-<site>-<NN>) -> rated capacity in kilograms.
CAPACITY_KG = {1: 5000, 2: 10000, 3: 2000}

# Valid status and shift codes.
STATUSES = ("OK", "CALIB_WARN", "FAULT")
SHIFTS = ("DAY", "EVENING", "NIGHT")

# Device status -> calibration state and severity level.
CALIBRATION_STATES = {
    "OK": "CALIBRATED",
    "CALIB_WARN": "DUE_SOON",
    "FAULT": "UNCALIBRATED",
}
SEVERITIES = {"OK": 0, "CALIB_WARN": 1, "FAULT": 2}

# The UTC hour at which each shift begins.
SHIFT_START_HOURS = {"DAY": 6, "EVENING": 14, "NIGHT": 22}

# Row-level data quality thresholds.
MIN_GROSS_KG = 1
MAX_GROSS_KG = 15000
NET_TOLERANCE_KG = 0.01
LATE_AFTER_S = 300

# Watermark, window and refresh durations, in seconds.
WATERMARK_DELAY_S = 30
THROUGHPUT_WINDOW_S = 300
SESSION_GAP_S = 300
REFRESH_PERIOD_S = 900

# Hourly audit thresholds, and the sentinel lag reported when Silver is empty.
MAX_REJECT_RATE = 0.10
MAX_NULL_RATE = 0.01
MAX_FRESHNESS_LAG_S = 600
MAX_GOLD_GAP = 0.05
NO_DATA_LAG_S = 9999
