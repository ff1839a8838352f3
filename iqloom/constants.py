"""Radio link settings and column names shared by all jobs."""

# Link timing: samples per second, samples per symbol, and the length of a streaming chunk.
SAMPLE_RATE = 32_000
SAMPLES_PER_SYMBOL = 4
CHUNK_SECONDS = 15
CHUNK_SAMPLES = SAMPLE_RATE * CHUNK_SECONDS

# The standard length of a stored capture.
CAPTURE_SYMBOLS = 500
CAPTURE_SAMPLES = CAPTURE_SYMBOLS * SAMPLES_PER_SYMBOL

# Number of leading values used for model features, and the noise power assumed by the SNR estimate.
FEATURE_WINDOW = 500
NOISE_FLOOR = 0.01

# Expected operating range of the link's signal-to-noise ratio, in dB.
SNR_RANGE_DB = (0.0, 40.0)

# Default seed for all random number generation.
SEED = 42

# The modulation schemes used as class labels.
SCHEME_NAMES = ("BPSK", "QPSK", "16-QAM")

# Feature table columns: eight signal features, the SNR, the label and two link metrics.
SIGNAL_FEATURES = (
    "mean",
    "variance",
    "skewness",
    "kurtosis",
    "fft_mean",
    "spectral_entropy",
    "signal_power",
    "energy",
)
MODEL_INPUTS = (*SIGNAL_FEATURES, "snr_db")
LABEL = "modulation_type"
FEATURE_TABLE_COLUMNS = (*MODEL_INPUTS, LABEL, "ber", "throughput")

# Features come from raw samples with an estimated SNR, or from demodulated bits with the true SNR.
IQ_PROFILE = "iq"
BIT_PROFILE = "bits"

# Prediction column for each model in the voting ensemble.
MODEL_COLUMNS = {
    "RandomForest": "rf_pred",
    "GradientBoosting": "gb_pred",
    "SVM": "svm_pred",
}
VOTE_COLUMNS = tuple(MODEL_COLUMNS.values())

CAPTURE_KEY = ("capture_id",)
ROW_KEY = ("row_id",)
CHUNK_KEY = ("stream_id", "chunk_no")
