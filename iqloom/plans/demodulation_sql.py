"""The results of `iqloom.plans.demodulation` in DuckDB's SQL."""

from iqloom.plans.shared_sql import (
    VALID_CAPTURES_CTES,
    SNR_BAND,
    bits,
    decisions,
    error_rate,
    count_mismatches,
    nearest,
    scale_to_unit_power,
)

_DECIDED_CTES = f"""{VALID_CAPTURES_CTES},
symbol_samples AS (SELECT *, modulation_type AS scheme FROM capture_samples WHERE n % 4 = 0),
decided AS {decisions("symbol_samples", "capture_id")},
known AS (SELECT capture_id, snr_db, truth, {bits("truth")} AS sent_bits FROM labelled WHERE has_truth)"""

DECIDE_SYMBOLS = f"""
WITH {_DECIDED_CTES}
SELECT capture_id, scheme AS modulation_type, len(symbols)::INTEGER AS n_symbols, point_idxs, symbols FROM decided
"""

SYMBOLS_TO_BITS = f"""
WITH {_DECIDED_CTES},
stepped AS (
    SELECT *, [points[(x - list_prepend(0, point_idxs)[k] + len(points)) % len(points) + 1].symbol
               FOR x, k IN point_idxs] AS steps
    FROM decided JOIN schemes USING (scheme)
)
SELECT capture_id, len(bits)::INTEGER AS n_bits, bits, {bits("steps")} AS differential_bits FROM stepped
"""

ERROR_RATES = f"""
WITH {_DECIDED_CTES}
SELECT capture_id, scheme AS modulation_type, {error_rate("sent_bits", "bits")} AS ber,
    {error_rate("truth", "symbols")} AS ser, {error_rate("truth", "bits")} AS raw_ber
FROM decided LEFT JOIN known USING (capture_id)
"""

SWEEP_SCHEMES = f"""
WITH {_DECIDED_CTES},
tried AS (SELECT * EXCLUDE (scheme), unnest((SELECT list(scheme) FROM schemes)) AS scheme FROM symbol_samples)
SELECT capture_id, scheme, {error_rate("sent_bits", "bits")} AS ber, {error_rate("truth", "bits")} AS raw_ber,
    8000::DOUBLE * bits_per_symbol AS throughput
FROM {decisions("tried", "capture_id")} JOIN schemes USING (scheme) LEFT JOIN known USING (capture_id)
"""

MATCHED_FILTER_ERRORS = f"""
WITH {_DECIDED_CTES},
means AS (
    SELECT capture_id, modulation_type AS scheme, n // 4 AS n, sum(i) / 4 AS i, sum(q) / 4 AS q
    FROM capture_samples GROUP BY ALL
)
SELECT capture_id, len(sent_bits)::INTEGER AS n_bits,
    {count_mismatches("sent_bits", "decided.bits")}::INTEGER AS errors_plain,
    {count_mismatches("sent_bits", "filtered.bits")}::INTEGER AS errors_filtered
FROM known JOIN decided USING (capture_id) JOIN {decisions("means", "capture_id")} AS filtered USING (capture_id)
"""

TIMING_OFFSET_SEARCH = f"""
WITH {_DECIDED_CTES},
shifted AS (SELECT *, modulation_type AS scheme, (n % 4)::INTEGER AS sample_offset FROM capture_samples),
rates AS (
    SELECT capture_id, sample_offset, {error_rate("sent_bits", "bits")} AS ber
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS sample_offset FROM known)
    LEFT JOIN {decisions("shifted", "capture_id, sample_offset")} USING (capture_id, sample_offset)
)
SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY ber, sample_offset) = 1 AS is_best FROM rates
"""

BER_BY_SNR = f"""
WITH {_DECIDED_CTES},
counted AS (SELECT *, {count_mismatches("sent_bits", "bits")} AS errors FROM known JOIN decided USING (capture_id))
SELECT scheme AS modulation_type, {SNR_BAND} AS snr_band, count(*) AS n_captures,
    count(*) FILTER (errors = 0) AS n_error_free, sum(len(sent_bits))::BIGINT AS n_bits,
    sum(errors)::BIGINT AS n_errors, sum(errors) / sum(len(sent_bits)) AS ber
FROM counted
WHERE isfinite(snr_db)
GROUP BY ALL
"""

SYMBOL_CONFUSION = f"""
WITH {_DECIDED_CTES},
pairs AS (
    SELECT scheme AS modulation_type, unnest(truth) AS sent_symbol, unnest(symbols) AS decided_symbol
    FROM known JOIN decided USING (capture_id)
)
SELECT *, n_symbols / sum(n_symbols) OVER (PARTITION BY modulation_type, sent_symbol) AS share
FROM (SELECT *, count(*) AS n_symbols FROM pairs WHERE sent_symbol + decided_symbol IS NOT NULL GROUP BY ALL)
"""

_DEROTATED_COLUMNS = "i * cos(phase) + q * sin(phase) AS turned_i, q * cos(phase) - i * sin(phase) AS turned_q"

REFINE_CARRIER_PHASE = f"""
WITH RECURSIVE {_DECIDED_CTES},
scaled AS (FROM {scale_to_unit_power("symbol_samples", "capture_id")} JOIN schemes USING (scheme)),
phases(capture_id, iteration, phase) AS (
    SELECT capture_id, 0, 0::DOUBLE FROM labelled
    UNION ALL
    SELECT capture_id, iteration + 1, atan2(sum(q * point.i - i * point.q), sum(i * point.i + q * point.q))
    FROM (
        SELECT *, {nearest("turned_i", "turned_q")} AS point
        FROM (SELECT *, {_DEROTATED_COLUMNS} FROM scaled JOIN phases USING (capture_id) WHERE iteration < 10)
    )
    GROUP BY capture_id, iteration
),
corrected AS (
    SELECT capture_id, phase, bits_per_symbol, list({nearest("turned_i", "turned_q")}.symbol ORDER BY n) AS anew
    FROM (SELECT *, {_DEROTATED_COLUMNS} FROM scaled JOIN phases USING (capture_id) WHERE iteration = 10)
    GROUP BY ALL
)
SELECT capture_id, phase AS phase_rad, {error_rate("sent_bits", "bits")} AS ber_before,
    {error_rate("sent_bits", "new_bits")} AS ber_after
FROM (SELECT *, {bits("anew")} AS new_bits FROM corrected)
JOIN decided USING (capture_id) LEFT JOIN known USING (capture_id)
"""

FIT_CONSTELLATIONS = f"""
WITH RECURSIVE {_DECIDED_CTES},
scaled AS (SELECT scheme, i AS x, q AS y FROM {scale_to_unit_power("symbol_samples", "capture_id")}),
catalogue AS (SELECT scheme, unnest(points, recursive := true) FROM schemes),
fitted(iteration, scheme, point_idx, i, q, n_samples) AS (
    SELECT 0, scheme, point_idx, i, q, 0::BIGINT FROM catalogue
    UNION ALL
    SELECT iteration + 1, scheme, point_idx, coalesce(avg(x), i), coalesce(avg(y), q), count(x)
    FROM fitted LEFT JOIN (
        SELECT scheme, x, y, {nearest("x", "y")}.point_idx AS point_idx
        FROM scaled JOIN (
            SELECT scheme, list({{'point_idx': point_idx, 'i': i, 'q': q}}) AS points FROM fitted GROUP BY scheme
        ) USING (scheme)
    ) USING (scheme, point_idx)
    WHERE iteration < 10
    GROUP BY iteration, scheme, point_idx, i, q
)
SELECT scheme, point_idx, f.i, f.q, n_samples, sqrt((f.i - c.i) ^ 2 + (f.q - c.q) ^ 2) AS moved
FROM fitted AS f JOIN catalogue AS c USING (scheme, point_idx)
WHERE iteration = 10
"""
