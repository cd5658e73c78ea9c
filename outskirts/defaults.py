"""Default column names and tuned hyperparameters shared by all jobs."""

# Columns of a point table, before and after min-max scaling.
POINT_ID = "point_id"
AXES = ("x", "y")
SCALED_AXES = ("x_scaled", "y_scaled")

# Grouping keys for clusters provided in the input and for those assigned by clustering.
GROUP_KEY = ("group_id",)
CLUSTER_KEY = ("cluster_id",)

# Clustering: k-means with a fine or a coarse k, merged down to a few clusters.
FINE_K = 150
COARSE_K = 100
SEED = 42
N_CLUSTERS = 5

# Z-scores: cutoffs for wide and other clusters, plus a shape-independent cutoff.
WIDE_ASPECT_RATIO = 1.7
WIDE_CUTOFF = 3.0
OTHER_CUTOFF = 2.28
FIXED_CUTOFF = 2.288

# DBSCAN: the radius in scaled units, and the minimum number of points within it for a core point.
EPS = 0.035
MIN_SAMPLES = 57

# Autoencoder: layer widths, training hyperparameters and the reconstruction error threshold.
LAYER_WIDTHS = (2, 3, 2, 1, 2, 3, 2)
LEARNING_RATE = 0.001
EPOCHS = 25
BATCH_SIZE = 32
ERROR_QUANTILE = 0.999
ERROR_PERCENTILE = 100 * ERROR_QUANTILE

# Search grid for tuning hyperparameters against reviewer labels.
CANDIDATE_CUTOFF_HUNDREDTHS = range(150, 501)
CANDIDATE_EPS = (0.005, 0.01, 0.02, 0.035)
CANDIDATE_MIN_SAMPLES = (10, 57, 80)
