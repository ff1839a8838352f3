"""The results of `iqloom.plans.link` in DuckDB's SQL."""

from iqloom.plans.shared_sql import (
    TRANSMISSIONS_CTE,
    USABLE_SAMPLES_CTE,
    VOTES_CTES,
    bits,
    error_rate,
    nearest,
    scale_to_unit_power,
)

_SWEPT_CTES = f"""{USABLE_SAMPLES_CTE}, {TRANSMISSIONS_CTE}, {VOTES_CTES},
tried AS (
    SELECT *, unnest((SELECT list(scheme) FROM schemes)) AS scheme
    FROM (SELECT DISTINCT stream_id, chunk_no FROM usable)
),
decided AS (
    SELECT stream_id, chunk_no, scheme, place // 4 AS number, {nearest("i", "q")}.symbol AS symbol
    FROM {scale_to_unit_power("(SELECT * FROM usable WHERE place % 4 = 0)", "stream_id, chunk_no")}
    JOIN tried USING (stream_id, chunk_no) JOIN schemes USING (scheme)
),
known AS (
    SELECT stream_id, chunk_no, truth, {bits("truth")} AS sent_bits
    FROM sent JOIN schemes ON scheme = modulation_type
    WHERE len(truth) > 0 AND len([x FOR x IN truth IF x >= 0 AND x < len(points)]) = len(truth)
),
received AS (
    SELECT stream_id, chunk_no, scheme, list(coalesce(symbol, 0) ORDER BY number) AS symbols
    FROM (SELECT tried.*, unnest(range(len(sent_bits))) AS number FROM tried JOIN known USING (stream_id, chunk_no))
    LEFT JOIN decided USING (stream_id, chunk_no, scheme, number)
    GROUP BY ALL
),
swept AS (
    SELECT stream_id, chunk_no, scheme, scheme_idx, {error_rate("sent_bits", "bits")} AS ber,
        {error_rate("truth", "bits")} AS raw_ber, 8000::DOUBLE * bits_per_symbol AS throughput
    FROM (
        SELECT *, {bits("symbols")} AS bits
        FROM tried JOIN schemes USING (scheme) LEFT JOIN received USING (stream_id, chunk_no, scheme)
    )
    LEFT JOIN known USING (stream_id, chunk_no)
),
selected AS (
    SELECT current_votes.*, scheme, scheme_idx, 8000::DOUBLE * bits_per_symbol AS throughput
    FROM current_votes JOIN schemes ON scheme = selected_scheme
),
verified AS (SELECT * FROM selected NATURAL JOIN swept),
comparison AS (
    SELECT stream_id, chunk_no, scheme_idx AS row_order, scheme AS row_label, ber, raw_ber, throughput FROM swept
    UNION ALL
    SELECT stream_id, chunk_no, 3, 'Selected (' || scheme || ')', ber, raw_ber, throughput FROM verified
)"""

SCHEME_THROUGHPUT = f"""
WITH {TRANSMISSIONS_CTE}
SELECT stream_id, scheme, count(*) AS n_chunks, 8000::DOUBLE * bits_per_symbol AS throughput,
    15 * count(*) AS air_time_s, 8000 * bits_per_symbol * 15 * count(*) AS nominal_bits
FROM sent JOIN schemes ON scheme = modulation_type
GROUP BY stream_id, scheme, bits_per_symbol
"""

SWEEP_CHUNKS = f"WITH {_SWEPT_CTES} SELECT * EXCLUDE (scheme_idx) FROM swept"

VERIFY_SELECTED = f"WITH {_SWEPT_CTES} SELECT stream_id, chunk_no, selected_scheme, ber, raw_ber, throughput FROM verified"

COMPARISON_TABLE = f"WITH {_SWEPT_CTES} SELECT * FROM comparison"

BETTER_SCHEME_LOG = f"""
WITH {_SWEPT_CTES}
SELECT stream_id, chunk_no, selected_scheme, verified.ber AS selected_ber, swept.scheme AS best_scheme,
    swept.ber AS best_ber, swept.throughput - verified.throughput AS throughput_change
FROM verified JOIN swept USING (stream_id, chunk_no)
WHERE swept.ber < verified.ber
QUALIFY row_number() OVER (PARTITION BY stream_id, chunk_no ORDER BY swept.ber, swept.scheme_idx) = 1
"""

LINK_QUALITY_HOURLY = f"""
WITH {_SWEPT_CTES}
SELECT stream_id, to_timestamp(floor(epoch_us(voted_at) / 3600000000) * 3600) AS hour_start, count(*) AS n_chunks,
    avg(throughput) AS mean_throughput, count(ber) AS n_verified, avg(ber) AS mean_ber, max(ber) AS max_ber
FROM selected NATURAL LEFT JOIN swept
GROUP BY ALL
"""

FORMAT_REPORT = f"""
WITH {_SWEPT_CTES},
tables AS (
    SELECT stream_id, chunk_no,
        list(concat_ws('|', row_label, coalesce(printf('%.4f', ber), 'n/a'), coalesce(printf('%.4f', raw_ber), 'n/a'),
                       printf('%.0f', throughput)) ORDER BY row_order) AS table_lines
    FROM comparison GROUP BY ALL
)
SELECT stream_id, chunk_no,
    printf('Signal Classification Report - %s %2d %s', strftime(utc, '%a %b'), day(utc), strftime(utc, '%H:%M:%S %Y'))
        AS title,
    modulation_type, if(isfinite(snr_db), printf('%.2f dB', snr_db), NULL) AS snr_text,
    printf('RandomForest: %s; GradientBoosting: %s; SVM: %s',
           coalesce(rf_pred, 'n/a'), coalesce(gb_pred, 'n/a'), coalesce(svm_pred, 'n/a')) AS votes_text,
    selected_scheme, table_lines
FROM (SELECT *, make_timestamp(epoch_us(voted_at)) AS utc FROM verified)
JOIN tables USING (stream_id, chunk_no) LEFT JOIN sent USING (stream_id, chunk_no)
"""

VERIFY_STREAM = f"""
WITH {_SWEPT_CTES}
SELECT swept.* EXCLUDE (scheme_idx), coalesce(scheme = selected_scheme, false) AS is_selected
FROM swept LEFT JOIN current_votes USING (stream_id, chunk_no)
"""

METRIC_HISTORY = f"""
WITH {_SWEPT_CTES}
SELECT stream_id, chunk_no, 15 * chunk_no AS time_s, ber, raw_ber, throughput, scheme_idx
FROM selected NATURAL LEFT JOIN swept
"""

WRITE_REPORTS = f"""
WITH {_SWEPT_CTES},
rates AS (
    SELECT stream_id, chunk_no, max(ber) FILTER (scheme = 'BPSK') AS ber_bpsk,
        max(ber) FILTER (scheme = 'QPSK') AS ber_qpsk, max(ber) FILTER (scheme = '16-QAM') AS ber_16qam
    FROM swept GROUP BY ALL
)
SELECT vote_id, stream_id, chunk_no, 'report_' || floor(epoch(voted_at))::BIGINT AS report_name, modulation_type,
    snr_db, rf_pred, gb_pred, svm_pred, selected_scheme, ber_bpsk, ber_qpsk, ber_16qam,
    ber AS selected_ber, raw_ber AS selected_raw_ber, throughput AS selected_throughput
FROM votes JOIN swept USING (stream_id, chunk_no) JOIN rates USING (stream_id, chunk_no)
LEFT JOIN sent USING (stream_id, chunk_no)
WHERE scheme = selected_scheme
"""
