"""Default processing settings of the survey pipeline."""

# Plane cross-match radius, in mosaic pixels.
MATCH_RADIUS_PX = 1.5
# Sky cross-match radius, in degrees (20 arcseconds).
MATCH_RADIUS_DEG = 20.0 / 3600.0
# Calibration grid per frame (columns, rows).
FLUX_GRID = (4, 4)
# Variability threshold, in population standard deviations of the flux ratio.
VARIABILITY_K = 3.0
# Calibrators are detections with a magnitude error below this.
CALIBRATOR_MAX_MAG_ERR = 0.05
# Blocks per camera in the sky index.
N_BLOCKS = 10_000
# Exposure cadence in seconds; one exposure round lasts this long.
CADENCE_S = 15
# Survey second 0 is 2017-10-11 16:00:00 UTC.
SURVEY_EPOCH_UTC = "2017-10-11 16:00:00"
SURVEY_EPOCH_UNIX = 1507737600
# Night labels: night of date 2017-10-12 plus floor((t - 43200) / 86400) days.
NIGHT_BASE_DATE = "2017-10-12"
NIGHT_SHIFT_S = 43200
# Photometric zero point in Jansky for the derived flux column.
FLUX_ZERO_JY = 3640.0
# Strip height of the catalog zone column, in arcseconds.
ZONE_ARCSEC = 10.0
