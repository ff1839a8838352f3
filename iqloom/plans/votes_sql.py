"""The results of `iqloom.plans.votes` in DuckDB's SQL."""

from iqloom.plans.shared_sql import TRANSMISSIONS_CTE, SNR_BAND, VOTES_CTES

_LABELLED_CTES = f"""{VOTES_CTES}, {TRANSMISSIONS_CTE},
labelled AS (
    SELECT * FROM current_votes JOIN sent USING (stream_id, chunk_no)
    WHERE modulation_type IN (SELECT scheme FROM schemes)
),
models AS (SELECT unnest(['RandomForest', 'GradientBoosting', 'SVM', 'MajorityVote']) AS model),
predictions AS (
    SELECT stream_id, chunk_no, modulation_type,
        unnest(['RandomForest', 'GradientBoosting', 'SVM', 'MajorityVote']) AS model,
        unnest([rf_pred, gb_pred, svm_pred, selected_scheme]) AS prediction
    FROM labelled
)"""

_ACCURACY_AGGREGATES = """count(*) AS n_chunks, count(*) FILTER (selected_scheme = modulation_type) AS n_correct,
    n_correct / n_chunks AS accuracy"""

MAJORITY_VOTE = f"""
WITH {VOTES_CTES}
SELECT stream_id, chunk_no, vote_id, selected_scheme, list_count([rf_pred, gb_pred, svm_pred])::INTEGER AS n_votes,
    len([x FOR x IN [rf_pred, gb_pred, svm_pred] IF x = selected_scheme])::INTEGER AS n_agree
FROM current_votes
"""

SCHEME_DWELL_RUNS = f"""
WITH {VOTES_CTES},
islands AS (
    SELECT *, chunk_no - row_number() OVER (PARTITION BY stream_id, scheme ORDER BY chunk_no) AS island
    FROM current_votes JOIN schemes ON scheme = selected_scheme
),
runs AS (
    SELECT stream_id, min(chunk_no) AS first_chunk_no, max(chunk_no) AS last_chunk_no, scheme,
        15 * count(*) AS duration_s
    FROM islands GROUP BY stream_id, scheme, island
)
SELECT runs.*, earlier.scheme AS switched_from
FROM runs LEFT JOIN runs AS earlier
    ON earlier.stream_id = runs.stream_id AND earlier.last_chunk_no = runs.first_chunk_no - 1
"""

VOTE_ACCURACY = f"""
WITH {_LABELLED_CTES}
SELECT model, count(chunk_no) AS n_chunks, count(*) FILTER (prediction = modulation_type) AS n_correct,
    count(chunk_no) FILTER (prediction IS NULL) AS n_abstained, n_correct / nullif(n_chunks, 0) AS accuracy
FROM models LEFT JOIN predictions USING (model)
GROUP BY model
"""

CLASSIFICATION_REPORT = f"""
WITH {_LABELLED_CTES},
counts AS (
    SELECT scheme,
        (SELECT count(*) FROM labelled WHERE modulation_type = scheme) AS n,
        (SELECT count(*) FROM labelled WHERE selected_scheme = scheme) AS selected,
        (SELECT count(*) FROM labelled WHERE selected_scheme = scheme AND modulation_type = scheme) AS hits
    FROM schemes
),
scores AS (
    SELECT *, hits / greatest(selected, 1) AS p, hits / greatest(n, 1) AS r, if(hits > 0, 2 * p * r / (p + r), 0) AS f,
        (SELECT greatest(count(*), 1) FROM labelled) AS total
    FROM counts
)
SELECT scheme AS row_label, p AS precision, r AS recall, f AS f1, n AS support FROM scores
UNION ALL
SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM scores
UNION ALL
SELECT 'weighted avg', sum(p * n / total), sum(r * n / total), sum(f * n / total), sum(n)::BIGINT FROM scores
UNION ALL
SELECT 'accuracy', sum(hits / total), sum(hits / total), sum(hits / total), sum(n)::BIGINT FROM scores
"""

CONFUSION_MATRIX = f"""
WITH {_LABELLED_CTES},
cells AS (
    SELECT *, unnest((SELECT list(scheme) || ['other'] FROM schemes)) AS predicted
    FROM (SELECT model, unnest((SELECT list(scheme) FROM schemes)) AS true_scheme FROM models)
),
seen AS (
    SELECT chunk_no, model, modulation_type AS true_scheme, coalesce(scheme, 'other') AS predicted
    FROM predictions LEFT JOIN schemes ON scheme = prediction
)
SELECT model, true_scheme, predicted, count(chunk_no) AS n_chunks,
    count(chunk_no) / (SELECT nullif(count(*), 0) FROM labelled WHERE modulation_type = true_scheme) AS share
FROM cells LEFT JOIN seen USING (model, true_scheme, predicted)
GROUP BY model, true_scheme, predicted
"""

ACCURACY_BY_SNR = f"""
WITH {_LABELLED_CTES}
SELECT modulation_type, {SNR_BAND} AS snr_band, {_ACCURACY_AGGREGATES}
FROM labelled WHERE isfinite(snr_db) GROUP BY modulation_type, snr_band
"""

MODEL_AGREEMENT = f"""
WITH {_LABELLED_CTES},
pairs(model_a, model_b) AS (
    VALUES ('GradientBoosting', 'RandomForest'), ('GradientBoosting', 'SVM'), ('RandomForest', 'SVM')
),
both_voted AS (
    SELECT a.model AS model_a, b.model AS model_b, a.prediction = b.prediction AS agree,
        a.prediction = modulation_type AS a_right, b.prediction = modulation_type AS b_right
    FROM predictions AS a JOIN predictions AS b USING (stream_id, chunk_no, modulation_type)
    WHERE agree IS NOT NULL
)
SELECT model_a, model_b, count(agree) AS n_chunks, count(*) FILTER (agree) AS n_agree,
    count(*) FILTER (a_right AND NOT b_right) AS n_only_a, count(*) FILTER (b_right AND NOT a_right) AS n_only_b,
    count(*) FILTER (NOT a_right AND NOT b_right) AS n_both_wrong, n_agree / nullif(n_chunks, 0) AS agreement
FROM pairs LEFT JOIN both_voted USING (model_a, model_b)
GROUP BY model_a, model_b
"""

UPSERT_CHUNK_DECISIONS = f"""
WITH {VOTES_CTES}
SELECT stream_id, chunk_no, vote_id, voted_at, rf_pred, gb_pred, svm_pred, selected_scheme, n_versions
FROM current_votes
JOIN (SELECT stream_id, chunk_no, count(*) AS n_versions FROM votes GROUP BY ALL) USING (stream_id, chunk_no)
"""

STREAM_STATUS_BOARD = f"""
WITH {VOTES_CTES}
SELECT stream_id, count(*) AS n_chunks, count(*) FILTER (scheme = 'BPSK') AS n_bpsk,
    count(*) FILTER (scheme = 'QPSK') AS n_qpsk, count(*) FILTER (scheme = '16-QAM') AS n_16qam,
    avg(8000 * bits_per_symbol) AS mean_throughput, max(chunk_no) AS last_chunk_no,
    last(voted_at ORDER BY chunk_no) AS last_voted_at, last(selected_scheme ORDER BY chunk_no) AS last_scheme
FROM current_votes LEFT JOIN schemes ON scheme = selected_scheme
GROUP BY stream_id
"""

LIVE_ACCURACY_WINDOWS = f"""
WITH {_LABELLED_CTES}
SELECT stream_id, time_bucket(INTERVAL 1 MINUTE, sent_at) - to_minutes(back) AS window_start, {_ACCURACY_AGGREGATES}
FROM (SELECT *, unnest(range(5)) AS back FROM labelled)
GROUP BY stream_id, window_start
"""
