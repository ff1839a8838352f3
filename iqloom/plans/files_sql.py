"""The results of `iqloom.plans.files` in DuckDB's SQL. Binary files are decoded from their hex digits."""

from iqloom.constants import FEATURE_TABLE_COLUMNS, LABEL
from iqloom.plans.captures_sql import IQ_FEATURES
from iqloom.plans.demodulation_sql import ERROR_RATES
from iqloom.plans.shared_sql import (
    VALID_CAPTURES_CTES,
    TRANSMISSIONS_CTE,
    SIGNAL_FEATURES,
    USABLE_SAMPLES_CTE,
    bits,
    decisions,
    error_rate,
    features,
    leading_bits,
)

_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'


def _blob_to_bytes(blob: str) -> str:
    return f"[('0x' || pair)::INTEGER FOR pair IN regexp_extract_all(coalesce(hex({blob}), ''), '..')]"


def _read_unsigned(offset: str, width: str) -> str:
    return f"list_sum([bytes[{offset} + b + 1]::HUGEINT << (8 * b) FOR b IN range({width})])"


def _fields(line: str) -> str:
    return f"""if(regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'), [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1)
    ], NULL)"""


def _parse_decimal(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


_SIGNALS_CTES = f"""
signal_words AS (
    SELECT *, [{_read_unsigned("4 * k", "4")}::BIGINT FOR k IN range(len(bytes) // 8 * 2)] AS words
    FROM (SELECT *, {_blob_to_bytes("file_bytes")} AS bytes FROM signal_files WHERE file_path LIKE 'signals/_%.dat')
),
signal_values AS (
    SELECT *, [(if(w >> 31 = 1, -1, 1) * CASE (w >> 23) & 255
            WHEN 255 THEN if(w & 8388607 = 0, 'inf', 'nan')::DOUBLE
            WHEN 0 THEN (w & 8388607) * pow(2, -149)
            ELSE (8388608 + (w & 8388607)) * pow(2, ((w >> 23) & 255) - 150)
        END)::FLOAT FOR w IN words] AS floats
    FROM signal_words
),
signals AS (
    SELECT file_path, modified_at, file_path[9:-5] AS capture_id,
        (len(bytes) // 8)::INTEGER AS n_samples, (len(bytes) % 8)::INTEGER AS spare_bytes,
        len([k FOR k IN range(1, len(floats), 2) IF NOT (isfinite(floats[k]) AND isfinite(floats[k + 1]))])::INTEGER
            AS n_nonfinite,
        list_select(floats, range(1, len(floats), 2)) AS i, list_select(floats, range(2, len(floats) + 1, 2)) AS q
    FROM signal_values
)"""

_SIDECARS_CTES = rf"""
sidecar_rows AS (
    SELECT *, if(lines[1] = 'signal_type,snr_db,samples,timestamp,file_path,bits_file' AND len(found) = 6, found, NULL)
        AS fields
    FROM (
        SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines, {_fields("lines[2]")} AS found
        FROM sidecar_files WHERE file_path LIKE 'metadata/_%.csv'
    )
),
sidecars AS (
    SELECT file_path, modified_at, file_path[10:-5] AS capture_id, fields IS NOT NULL AS readable,
        fields[1] AS modulation_type, {_parse_decimal("fields[2]")} AS snr_db,
        if(regexp_full_match(fields[3], '{_INTEGER_PATTERN}'), try_cast(fields[3] AS INTEGER), NULL) AS samples,
        if(regexp_full_match(fields[4], '{_INTEGER_PATTERN}'), try_cast(fields[4] AS BIGINT), NULL) AS epoch_ms,
        fields[5] AS signal_path, fields[6] AS bits_file
    FROM sidecar_rows
)"""

_TRUTHS_CTES = rf"""
truth_headers AS (
    SELECT *, 10 + bytes[9] + 256 * bytes[10] AS start,
        array_to_string([chr(b) FOR b IN bytes[11:start]], '') AS header,
        try_cast(regexp_extract(header, '''descr'': *''(<i8|<i4|\|u1)''', 1)[3] AS INTEGER) AS width,
        try_cast(regexp_extract(header, '''shape'': *\(([0-9]+),\)', 1) AS HUGEINT) AS size,
        coalesce(hex(file_bytes) LIKE '934E554D50590100%' AND len(bytes) >= start + width * size, false) AS readable
    FROM (SELECT *, {_blob_to_bytes("file_bytes")} AS bytes FROM symbol_files)
),
truths AS (
    SELECT file_path, modified_at, readable, n_symbols,
        [if(width > 1 AND u >> (8 * width - 1) = 1, u - (1::HUGEINT << (8 * width)), u)::BIGINT
         FOR u IN [{_read_unsigned("start + width * k", "width")} FOR k IN range(n_symbols)]] AS truth
    FROM (SELECT *, if(readable, size, NULL)::INTEGER AS n_symbols FROM truth_headers)
)"""

_INSPECTED_CTES = f"""{_SIGNALS_CTES}, {_SIDECARS_CTES}, {_TRUTHS_CTES},
inspected AS (
    SELECT signals.*, modulation_type, snr_db, epoch_ms, truth, bits_per_symbol,
        greatest(signals.modified_at, sidecars.modified_at, truths.modified_at) AS ready_at,
        CASE
            WHEN n_samples = 0 OR n_nonfinite > 0 THEN 'bad_signal'
            WHEN sidecars.file_path IS NULL THEN 'no_sidecar'
            WHEN NOT sidecars.readable THEN 'bad_sidecar'
            WHEN scheme IS NULL THEN 'unknown_scheme'
            WHEN truths.file_path IS NULL THEN 'no_truth'
            WHEN list_min(truth) >= 0 AND list_max(truth) < len(points) THEN 'ok'
            ELSE 'bad_truth'
        END AS status
    FROM signals LEFT JOIN sidecars USING (capture_id) LEFT JOIN truths ON truths.file_path = bits_file
    LEFT JOIN schemes ON scheme = modulation_type
),
accepted AS (SELECT * FROM inspected WHERE status = 'ok')"""

READ_IQ_FILES = (
    f"WITH {_SIGNALS_CTES} SELECT * EXCLUDE (file_path, modified_at) FROM signals"
)

READ_CAPTURE_METADATA = (
    f"WITH {_SIDECARS_CTES} SELECT * EXCLUDE (file_path, modified_at) FROM sidecars"
)

READ_TRUTH_SYMBOLS = f"WITH {_TRUTHS_CTES} SELECT * EXCLUDE (modified_at) FROM truths"

_FEATURE_VALUES = ", ".join(
    f"if(valid, {f'fields[{index}]' if name == LABEL else _parse_decimal(f'fields[{index}]')}, NULL) AS {name}"
    for index, name in enumerate(FEATURE_TABLE_COLUMNS, start=1)
)

READ_FEATURE_TABLE = f"""
WITH lines AS (
    SELECT *, {_fields("line_text")} AS fields FROM feature_lines
    WHERE line_text NOT IN ('', '{",".join(FEATURE_TABLE_COLUMNS)}')
),
checked AS (
    SELECT *, coalesce(
        len(fields) = 12 AND [x FOR x IN fields[:9] || fields[11:] IF NOT regexp_full_match(x, '-?inf|{_NUMBER_PATTERN}')] = [],
        false
    ) AS valid
    FROM lines
)
SELECT file_path, line_no, valid, {_FEATURE_VALUES} FROM checked
"""

PARSE_CAPTURE_NAMES = rf"""
WITH {_SIDECARS_CTES},
names AS (
    SELECT file_path, file_path[9:-5] AS capture_id, part.scheme AS name_scheme,
        try_cast(part.number AS INTEGER) AS capture_no, try_cast(part.ms AS BIGINT) AS ms
    FROM (
        SELECT *, regexp_extract(file_path, '^signals/(.*)_([0-9]{{1,9}})_([0-9]{{1,13}})\.dat$',
                                 ['scheme', 'number', 'ms']) AS part
        FROM signal_files
    )
    WHERE part.scheme IN (SELECT scheme FROM schemes)
)
SELECT signal_files.file_path, name_scheme IS NOT NULL AS well_formed, name_scheme, capture_no,
    make_timestamptz(ms * 1000) AS captured_at, 'metadata/' || capture_id || '.csv' AS sidecar_path,
    if(readable, coalesce(modulation_type = name_scheme AND epoch_ms = ms, false), NULL) AS matches_sidecar
FROM signal_files LEFT JOIN names USING (file_path) LEFT JOIN sidecars USING (capture_id)
"""

ATTACH_LABELS = f"""
WITH {_INSPECTED_CTES}
SELECT capture_id, status, modulation_type, snr_db, n_samples, try_cast(truth AS INTEGER[]) AS truth FROM inspected
"""

VALIDATE_CAPTURE_FOLDER = f"""
WITH {_INSPECTED_CTES}, linked AS (SELECT * FROM sidecars WHERE capture_id IN (SELECT capture_id FROM signals))
SELECT 'signal' AS kind, file_path, coalesce(status, 'ignored') AS status
FROM signal_files LEFT JOIN inspected USING (file_path)
UNION ALL
SELECT 'sidecar', file_path, CASE
        WHEN file_path IN (SELECT file_path FROM linked) THEN 'linked'
        WHEN file_path IN (SELECT file_path FROM sidecars) THEN 'orphan'
        ELSE 'ignored'
    END
FROM sidecar_files
UNION ALL
SELECT 'truth', file_path, if(file_path IN (SELECT bits_file FROM linked), 'linked', 'orphan') FROM symbol_files
"""

INGEST_CAPTURE_FOLDER = f"""
WITH {_INSPECTED_CTES}
SELECT capture_id, modulation_type, snr_db, epoch_ms, n_samples, i, q, truth::INTEGER[] AS truth FROM accepted
"""

WATCH_CAPTURE_FOLDER = f"""
WITH {_INSPECTED_CTES}
SELECT capture_id, modulation_type, snr_db, n_samples, len(truth)::INTEGER AS n_symbols, ready_at FROM accepted
"""

WRITE_CAPTURES = """
SELECT DISTINCT capture_id, captured_at, modulation_type, snr_db,
    floor(epoch_us(captured_at) / 1000)::BIGINT AS epoch_ms, len(i)::INTEGER AS n_samples, i, q, truth
FROM captures
"""

MERGE_NEW_CAPTURES = f"""
WITH {_INSPECTED_CTES}
SELECT capture_id, if(capture_id IN (SELECT capture_id FROM captures), 'updated', 'inserted') AS outcome,
    modulation_type, snr_db, n_samples, len(truth)::INTEGER AS n_symbols
FROM accepted
UNION
SELECT capture_id, 'kept', modulation_type, snr_db, len(i)::INTEGER, len(truth)::INTEGER
FROM captures ANTI JOIN accepted USING (capture_id)
"""

EXPORT_CAPTURE_METADATA = """
SELECT DISTINCT capture_id, nullif(modulation_type, '') AS signal_type, if(isfinite(snr_db), snr_db, NULL) AS snr_db,
    len(truth)::INTEGER AS samples, floor(epoch_us(captured_at) / 1000)::BIGINT AS epoch_ms,
    'signals/' || capture_id || '.dat' AS file_path, 'metadata/' || capture_id || '_bits.npy' AS bits_file
FROM captures
"""

ARCHIVE_STREAM_CHUNKS = f"""
WITH {USABLE_SAMPLES_CTE}, {TRANSMISSIONS_CTE},
chunks AS (
    SELECT stream_id, chunk_no, min(ts) AS captured_at, list(place::INTEGER ORDER BY n) AS positions,
        list(i::FLOAT ORDER BY n) AS i, list(q::FLOAT ORDER BY n) AS q
    FROM usable GROUP BY stream_id, chunk_no
)
SELECT stream_id, chunk_no, stream_id || '_' || chunk_no AS capture_id, captured_at, modulation_type, snr_db,
    positions, i, q, truth
FROM chunks LEFT JOIN sent USING (stream_id, chunk_no)
"""

EXTRACT_FEATURE_TABLE = f"""
WITH {_INSPECTED_CTES},
capture_samples AS (
    SELECT capture_id, modulation_type AS scheme, generate_subscripts(i, 1) - 1 AS n,
        unnest(i)::DOUBLE AS i, unnest(q)::DOUBLE AS q
    FROM accepted
),
decided AS {decisions("(SELECT * FROM capture_samples WHERE n < 2000 AND n % 4 = 0)", "capture_id")},
first_bits AS {leading_bits("decided")},
known AS (SELECT *, truth[:500] AS sent, {bits("truth[:500]")} AS sent_bits FROM accepted)
SELECT capture_id, {SIGNAL_FEATURES}, known.snr_db, modulation_type, {error_rate("sent_bits", "bits")} AS ber,
    8000::DOUBLE * bits_per_symbol AS throughput, {error_rate("sent", "bits")} AS raw_ber
FROM known JOIN decided USING (capture_id) JOIN {features("first_bits", "capture_id")} USING (capture_id)
"""

_FINITE_SAMPLES_CONDITION = "len([x FOR x IN i || q IF isfinite(x)]) = 2 * len(i)"

EXTRACT_SHAPED_FEATURES = f"""
WITH usable AS (
    SELECT *, recording_id AS capture_id,
        len(truth) > 0 AND len([x FOR x IN truth IF x >= 0 AND x < len(points)]) = len(truth) AS has_truth
    FROM (SELECT DISTINCT ON (recording_id) * FROM shaped_captures) JOIN schemes ON scheme = modulation_type
    WHERE len(i) > 0 AND len(i) = len(q) AND {_FINITE_SAMPLES_CONDITION} AND sample_offset >= 0 AND differential IS NOT NULL
        AND len(taps) > 0 AND len([x FOR x IN taps IF isfinite(x)]) = len(taps)
),
pulses AS (
    SELECT capture_id, scheme, n, sum(tap * i) AS i, sum(tap * q) AS q
    FROM (SELECT capture_id, scheme, unnest(range(sample_offset, len(i) - len(taps) + 1, 4)) AS n FROM usable)
    JOIN (SELECT capture_id, generate_subscripts(taps, 1) AS m, unnest(taps) AS tap FROM usable) USING (capture_id)
    JOIN (SELECT capture_id AS owner, generate_subscripts(i, 1) AS place, unnest(i) AS i, unnest(q) AS q FROM usable)
        ON owner = capture_id AND place = n + m
    GROUP BY ALL
),
decoded AS (
    SELECT usable.*, coalesce(if(
        differential,
        [points[(x - list_prepend(0, point_idxs)[k] + len(points)) % len(points) + 1].symbol FOR x, k IN point_idxs],
        symbols
    ), []) AS received
    FROM usable LEFT JOIN {decisions("pulses", "capture_id")} USING (capture_id)
),
unpacked AS (SELECT *, {bits("received")} AS bits, {bits("if(has_truth, truth, NULL)")} AS sent_bits FROM decoded),
first_bits AS {leading_bits("unpacked")}
SELECT recording_id, {SIGNAL_FEATURES}, if(isfinite(unpacked.snr_db), unpacked.snr_db, NULL) AS snr_db,
    modulation_type, {error_rate("sent_bits", "bits")} AS ber, 8000::DOUBLE * bits_per_symbol AS throughput
FROM unpacked JOIN {features("first_bits", "capture_id")} USING (capture_id)
"""

_EXPORTED_COLUMNS = ", ".join(
    (
        f"nullif(translate({name}, chr(13) || chr(10), '  '), '') AS {name}"
        if name == "modulation_type"
        else f"if(isfinite({name}), {name}, NULL) AS {name}"
    )
    for name in FEATURE_TABLE_COLUMNS
)

WRITE_FEATURE_TABLE = f"SELECT true AS valid, {_EXPORTED_COLUMNS} FROM feature_rows"

REFRESH_FEATURE_TABLE = f"""
WITH {VALID_CAPTURES_CTES}
SELECT described.*, intact.modulation_type, ber, 8000::DOUBLE * bits_per_symbol AS throughput,
    if(captured_at < TIMESTAMPTZ '2025-07-01 00:00:00+00', 1, 2) AS run_no
FROM ({IQ_FEATURES}) AS described JOIN intact USING (capture_id) LEFT JOIN ({ERROR_RATES}) USING (capture_id)
LEFT JOIN schemes ON scheme = intact.modulation_type
"""

BUILD_FEATURE_TABLE = f"SELECT * EXCLUDE (run_no) FROM ({REFRESH_FEATURE_TABLE})"
