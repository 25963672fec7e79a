"""Thresholds for validation, alerting and drift monitoring."""

# Maximum field lengths, in code points.
MAX_TITLE_LENGTH = 500
MAX_REVIEW_LENGTH = 10_000
MAX_REQUEST_LENGTH = 5_000

MAX_REVIEWS_PER_CALL = 100

# A length more than this many interquartile ranges below Q1 or above Q3 is an outlier.
OUTLIER_IQR_FACTOR = 1.5

# A class is dominant if it exceeds this percentage of labels or predictions.
DOMINANT_CLASS_PCT = 80

# Above this out-of-vocabulary rate, the model's vocabulary covers too little of a review.
HIGH_OOV_RATE = 0.35

# Low-confidence thresholds for a single prediction and for the mean across predictions.
LOW_CONFIDENCE = 0.2
LOW_MEAN_CONFIDENCE = 0.5

# Drift is flagged when a mean shifts by more than this many baseline standard deviations.
DRIFT_SIGMAS = 1.0

# Tolerance between logged and recomputed confidence, since the log stores only four decimals.
CONFIDENCE_TOLERANCE = 0.00025
