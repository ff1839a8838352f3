"""The results of `iqloom.plans.captures` in DuckDB's SQL."""

from iqloom.plans.shared_sql import (
    VALID_CAPTURES_CTES,
    MODEL_INPUTS,
    SIGNAL_FEATURES,
    SNR_BAND,
    decisions,
    features,
    leading_bits,
    moments,
    spectrum,
)

IQ_COMPONENTS = """
SELECT *, i * i + q * q AS sample_power
FROM (
    SELECT capture_id, generate_subscripts(i, 1) - 1 AS sample_idx,
        unnest([if(isfinite(x), x::DOUBLE, NULL) FOR x IN i]) AS i,
        unnest([if(isfinite(x), x::DOUBLE, NULL) FOR x IN q]) AS q
    FROM (SELECT DISTINCT ON (capture_id) * FROM captures)
    WHERE len(i) = len(q)
)
"""

FIT_LENGTH = """
SELECT capture_id, list_resize(c.i, 2000, 0) AS i, list_resize(q, 2000, 0) AS q, list_resize(truth, 500, 0) AS truth,
    if(len(c.i) < 2000, 0, len(c.i) - 2000)::INTEGER AS n_cut,
    if(len(c.i) > 2000, 0, 2000 - len(c.i))::INTEGER AS n_padded
FROM (SELECT DISTINCT ON (capture_id) * FROM captures) AS c
"""

IQ_FEATURES = f"""
WITH {VALID_CAPTURES_CTES}, first_samples AS (SELECT * FROM capture_samples WHERE n < 500)
SELECT capture_id, {MODEL_INPUTS} FROM {features("first_samples", "capture_id")}
"""

BIT_FEATURES = f"""
WITH {VALID_CAPTURES_CTES},
symbol_samples AS (SELECT *, modulation_type AS scheme FROM capture_samples WHERE n < 2000 AND n % 4 = 0),
first_bits AS {leading_bits(decisions("symbol_samples", "capture_id"))}
SELECT capture_id, {SIGNAL_FEATURES} FROM {features("first_bits", "capture_id")}
"""

POWER_ENERGY = f"""
WITH {VALID_CAPTURES_CTES}
SELECT capture_id, n_samples::INTEGER AS n_samples, signal_power, energy, snr_db AS estimated_snr_db
FROM {moments("capture_samples", "capture_id")}
"""

FFT_MAGNITUDE = f"""
WITH {VALID_CAPTURES_CTES}
SELECT capture_id, bin::INTEGER AS bin, 32000 * if(2 * bin < n_bins, bin, bin - n_bins) / n_bins AS frequency_hz,
    magnitude
FROM {spectrum("capture_samples", "capture_id")}
"""

CAPTURE_SPECTRAL_FEATURES = f"""
WITH {VALID_CAPTURES_CTES}
SELECT capture_id, n_samples::INTEGER AS n_samples, fft_mean, spectral_entropy
FROM {features("capture_samples", "capture_id")}
"""

MEAN_SPECTRUM_BY_SCHEME = f"""
WITH {VALID_CAPTURES_CTES},
segments AS (
    SELECT capture_id, modulation_type, s.n // 500 AS segment, s.n % 500 AS n, i, q
    FROM capture_samples AS s JOIN schemes ON scheme = modulation_type
    QUALIFY count(*) OVER (PARTITION BY capture_id, segment) = 500
)
SELECT modulation_type, bin::INTEGER AS bin, count(*) AS n_segments,
    avg(magnitude) AS mean_magnitude, max(magnitude) AS max_magnitude
FROM {spectrum("segments", "capture_id, modulation_type, segment")}
GROUP BY ALL
"""

SNR_ESTIMATE_BIAS = f"""
WITH {VALID_CAPTURES_CTES},
first_samples AS (SELECT * FROM capture_samples WHERE n < 500),
estimates AS (SELECT capture_id, snr_db AS estimate FROM {moments("first_samples", "capture_id")})
SELECT {SNR_BAND} AS snr_band, count(*) AS n_captures, avg(snr_db) AS mean_true_db, avg(estimate) AS mean_estimate_db,
    avg(estimate - snr_db) AS bias_db, sqrt(avg((estimate - snr_db) ^ 2)) AS rmse_db
FROM intact JOIN estimates USING (capture_id)
WHERE isfinite(snr_db) AND estimate IS NOT NULL
GROUP BY ALL
"""

TRAIN_SERVE_SKEW = f"""
WITH {VALID_CAPTURES_CTES},
trained AS (
    FROM (SELECT capture_id, modulation_type, {MODEL_INPUTS} FROM ({BIT_FEATURES}) JOIN labelled USING (capture_id))
    UNPIVOT INCLUDE NULLS (train FOR feature IN ({MODEL_INPUTS}))
),
served AS (FROM ({IQ_FEATURES}) UNPIVOT INCLUDE NULLS (serve FOR feature IN ({MODEL_INPUTS}))),
pairs AS (SELECT *, isfinite(train) AND isfinite(serve) AS known FROM trained JOIN served USING (capture_id, feature))
SELECT modulation_type, feature, count(*) FILTER (known) AS n_captures, avg(train) FILTER (known) AS train_mean,
    avg(serve) FILTER (known) AS serve_mean, avg(abs(train - serve)) FILTER (known) AS mean_abs_gap
FROM pairs
GROUP BY ALL
"""
