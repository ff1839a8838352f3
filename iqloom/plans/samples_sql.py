"""The results of `iqloom.plans.samples` in DuckDB's SQL."""

from iqloom.plans.shared_sql import MODEL_INPUTS, USABLE_SAMPLES_CTE, features, moments

SIGNAL_MOMENTS = f"""
WITH {USABLE_SAMPLES_CTE}
SELECT stream_id, chunk_no, n_samples, mean, variance, skewness, kurtosis
FROM {moments("usable", "stream_id, chunk_no")}
"""

CHUNK_SPECTRAL_FEATURES = f"""
WITH {USABLE_SAMPLES_CTE}
SELECT stream_id, chunk_no, n_samples, fft_mean, spectral_entropy FROM {features("usable", "stream_id, chunk_no")}
"""

STREAM_CHUNK_FEATURES = f"""
WITH {USABLE_SAMPLES_CTE}, first_samples AS (SELECT * FROM usable WHERE n < 500)
SELECT stream_id, chunk_no, n_samples::INTEGER AS n_used, {MODEL_INPUTS}
FROM {features("first_samples", "stream_id, chunk_no")}
"""

LIVE_FEATURE_DRIFT = f"""
WITH {USABLE_SAMPLES_CTE},
months AS (
    SELECT stream_id, chunk_no, strftime(timezone('UTC', min(received_at)), '%Y-%m') AS month FROM usable GROUP BY ALL
),
chunks AS (SELECT month, {MODEL_INPUTS} FROM ({STREAM_CHUNK_FEATURES}) JOIN months USING (stream_id, chunk_no)),
examples AS (
    SELECT month, true AS is_live, {MODEL_INPUTS} FROM chunks
    UNION ALL
    SELECT month, false, {MODEL_INPUTS} FROM feature_rows, (SELECT DISTINCT month FROM chunks)
    WHERE modulation_type IN ('BPSK', 'QPSK', '16-QAM')
),
counted AS (
    SELECT month, feature, count(*) FILTER (is_live) OVER whole AS n_live,
        count(*) FILTER (NOT is_live) OVER whole AS n_train,
        count(*) FILTER (is_live) OVER up_to / nullif(n_live, 0)
            - count(*) FILTER (NOT is_live) OVER up_to / nullif(n_train, 0) AS gap
    FROM (FROM examples WHERE len([x FOR x IN [{MODEL_INPUTS}] IF isfinite(x)]) = 9)
        UNPIVOT (x FOR feature IN ({MODEL_INPUTS}))
    WINDOW whole AS (PARTITION BY month, feature), up_to AS (whole ORDER BY x)
)
SELECT month, feature, n_live, n_train, max(abs(gap)) AS ks_distance FROM counted WHERE n_live > 0 GROUP BY ALL
"""

FILTER_STREAM_SAMPLES = f"""
WITH {USABLE_SAMPLES_CTE}
SELECT stream_id, sample_idx, sum(i) OVER ahead / 4 AS filtered_i, sum(q) OVER ahead / 4 AS filtered_q,
    (count(*) OVER ahead)::INTEGER AS n_taps
FROM usable
WINDOW ahead AS (PARTITION BY stream_id ORDER BY sample_idx RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING)
"""

STREAM_GAPS = f"""
WITH {USABLE_SAMPLES_CTE}
SELECT stream_id, lag(sample_idx) OVER along + 1 AS first_missing, sample_idx - 1 AS last_missing,
    sample_idx - first_missing AS n_missing, chunk_no = lag(chunk_no) OVER along AS within_chunk
FROM usable
WINDOW along AS (PARTITION BY stream_id ORDER BY sample_idx)
QUALIFY n_missing > 0
"""

CHUNK_STREAM_BY_COUNT = f"""
WITH {USABLE_SAMPLES_CTE}
SELECT stream_id, chunk_no, min(ts) AS chunk_start, count(*) AS n_samples,
    min(sample_idx) AS first_idx, max(sample_idx) AS last_idx, count(*) = 480000 AS is_complete,
    list(i::FLOAT ORDER BY sample_idx) AS i, list(q::FLOAT ORDER BY sample_idx) AS q
FROM usable
GROUP BY stream_id, chunk_no
"""

CHUNK_STREAM_BY_TIME = f"""
WITH {USABLE_SAMPLES_CTE}
SELECT stream_id, time_bucket(INTERVAL 15 SECONDS, ts) AS window_start, count(*) AS n_samples,
    min(sample_idx) AS first_idx, max(sample_idx) AS last_idx, avg(i * i + q * q) AS signal_power,
    list(i::FLOAT ORDER BY sample_idx) AS i, list(q::FLOAT ORDER BY sample_idx) AS q
FROM usable
WHERE ts IS NOT NULL
GROUP BY stream_id, window_start
"""
