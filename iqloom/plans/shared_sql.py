"""DuckDB SQL CTEs and query builders shared by the `*_sql` modules."""

VALID_CAPTURES_CTES = """
intact AS (
    SELECT * REPLACE (i::DOUBLE[] AS i, q::DOUBLE[] AS q)
    FROM (SELECT DISTINCT ON (capture_id) * FROM captures)
    WHERE len(i) > 0 AND len(i) = len(q) AND len([x FOR x IN i || q IF isfinite(x)]) = 2 * len(i)
),
labelled AS (
    SELECT intact.*, bits_per_symbol,
        coalesce(len(truth) > 0 AND len([x FOR x IN truth IF x >= 0 AND x < len(points)]) = len(truth), false)
            AS has_truth
    FROM intact JOIN schemes ON scheme = modulation_type
),
capture_samples AS (
    SELECT capture_id, modulation_type, generate_subscripts(i, 1) - 1 AS n, unnest(i) AS i, unnest(q) AS q FROM intact
)"""

USABLE_SAMPLES_CTE = """
usable AS (
    SELECT stream_id, sample_idx, ts, received_at, i::DOUBLE AS i, q::DOUBLE AS q,
        (sample_idx % 480000 + 480000) % 480000 AS place,
        (sample_idx - place) // 480000 AS chunk_no,
        row_number() OVER (PARTITION BY stream_id, chunk_no ORDER BY sample_idx) - 1 AS n
    FROM (SELECT DISTINCT * FROM stream_samples)
    WHERE isfinite(i) AND isfinite(q)
)"""

VOTES_CTES = """
votes AS (
    SELECT *, (
        SELECT vote FROM unnest([rf_pred, gb_pred, svm_pred]) AS cast_votes(vote)
        WHERE vote IS NOT NULL GROUP BY vote ORDER BY count(*) DESC, vote LIMIT 1
    ) AS selected_scheme
    FROM (SELECT DISTINCT * FROM chunk_votes)
),
current_votes AS (
    SELECT * FROM votes
    QUALIFY row_number() OVER (PARTITION BY stream_id, chunk_no ORDER BY voted_at DESC, vote_id DESC) = 1
)"""

TRANSMISSIONS_CTE = (
    "sent AS (SELECT DISTINCT ON (stream_id, chunk_no) * FROM transmissions)"
)

SIGNAL_FEATURES = "mean, variance, skewness, kurtosis, fft_mean, spectral_entropy, signal_power, energy"
MODEL_INPUTS = f"{SIGNAL_FEATURES}, snr_db"
SNR_BAND = "least(greatest(5 * floor(snr_db / 5), -5), 40)::INTEGER"


def spectrum(samples: str, key: str) -> str:
    """Return a subquery computing `bin`, `n_bins` and `magnitude` per key with a direct DFT of rows (`n`, `i`, `q`)."""
    return f"""(
        SELECT {key}, bin, n_bins,
            sqrt(fsum(i * cos(angle) + q * sin(angle)) ^ 2 + fsum(q * cos(angle) - i * sin(angle)) ^ 2) AS magnitude
        FROM (
            SELECT *, 2 * pi() * (bin * n % n_bins) / n_bins AS angle
            FROM (
                SELECT *, unnest(range(n_bins)) AS bin
                FROM (SELECT {key}, n, i, q, count(*) OVER (PARTITION BY {key}) AS n_bins FROM {samples})
            )
        )
        GROUP BY ALL
    )"""


def moments(samples: str, key: str) -> str:
    """Return a subquery computing the sample count, moments of `i` and signal power of rows (`i`, `q`) per key."""
    return f"""(
        SELECT {key}, count(*) AS n_samples, avg(i) AS mean, avg(d ^ 2) AS variance,
            if(min(i) < max(i), avg(d ^ 3) / avg(d ^ 2) ^ 1.5, NULL) AS skewness,
            if(min(i) < max(i), avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3, NULL) AS kurtosis,
            avg(i * i + q * q) AS signal_power, sum(i * i + q * q) AS energy,
            10 * log10(nullif(avg(i * i + q * q), 0) / 0.01) AS snr_db
        FROM (SELECT {key}, i, q, i - avg(i) OVER (PARTITION BY {key}) AS d FROM {samples})
        GROUP BY ALL
    )"""


def features(samples: str, key: str) -> str:
    """Return a subquery joining `moments` with mean spectral magnitude and spectral entropy."""
    return f"""(
        SELECT * FROM {moments(samples, key)} JOIN (
            SELECT {key}, avg(magnitude) AS fft_mean, -sum(p * ln(nullif(p, 0))) AS spectral_entropy
            FROM (
                SELECT *, magnitude / nullif(sum(magnitude) OVER (PARTITION BY {key}), 0) AS p
                FROM {spectrum(samples, key)}
            )
            GROUP BY ALL
        ) USING ({key})
    )"""


def scale_to_unit_power(symbols: str, key: str) -> str:
    """Return a subquery scaling rows (`i`, `q`) to unit mean power per key."""
    return f"""(
        SELECT * EXCLUDE (scale) REPLACE (i / scale AS i, q / scale AS q)
        FROM (SELECT *, coalesce(nullif(sqrt(avg(i * i + q * q) OVER (PARTITION BY {key})), 0), 1) AS scale
              FROM {symbols})
    )"""


def nearest(i: str, q: str, points: str = "points") -> str:
    """Return an expression selecting the constellation point struct in `points` nearest to a sample."""
    distance = f"({i} - p.i) * ({i} - p.i) + ({q} - p.q) * ({q} - p.q)"
    return f"list_min([{{'distance': {distance}, 'point': p}} FOR p IN {points}]).point"


def bits(symbols: str, width: str = "bits_per_symbol") -> str:
    """Return an expression unpacking a list of symbols into a list of bits."""
    return f"flatten([[((s >> b) & 1)::INTEGER FOR b IN range({width} - 1, -1, -1)] FOR s IN {symbols}])"


def decisions(symbols: str, key: str) -> str:
    """Return a subquery demodulating rows (`scheme`, `n`, `i`, `q`) into `point_idxs`, `symbols` and `bits` lists per key and scheme."""
    return f"""(
        SELECT * EXCLUDE (width), {bits("symbols", "width")} AS bits
        FROM (
            SELECT {key}, scheme, bits_per_symbol AS width,
                list(point.point_idx ORDER BY n) AS point_idxs, list(point.symbol ORDER BY n) AS symbols
            FROM (
                SELECT *, {nearest("i", "q")} AS point
                FROM {scale_to_unit_power(symbols, f"{key}, scheme")} JOIN schemes USING (scheme)
            )
            GROUP BY ALL
        )
    )"""


def count_mismatches(sent: str, received: str) -> str:
    """Return an expression counting positions where `sent` differs from `received`, which is zero-padded if shorter."""
    return f"list_sum([(x != coalesce({received}[k], 0))::INTEGER FOR x, k IN {sent}])"


def error_rate(sent: str, received: str) -> str:
    return f"{count_mismatches(sent, received)} / len({sent})"


def leading_bits(relation: str) -> str:
    """Return a subquery exploding the first 500 bits of each capture into rows (`n`, `i`, `q`)."""
    return f"""(
        SELECT capture_id, unnest(range(500)) AS n, unnest(list_resize(bits, 500, 0))::DOUBLE AS i, 0::DOUBLE AS q
        FROM {relation}
    )"""
