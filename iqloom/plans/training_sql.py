"""The results of `iqloom.plans.training` that involve no model and no draw, in DuckDB's SQL."""

from iqloom import constants
from iqloom.plans.shared_sql import MODEL_INPUTS

_COMPLETE_ROWS_CTE = f"complete AS (SELECT * FROM feature_rows WHERE len([x FOR x IN [{MODEL_INPUTS}] IF isfinite(x)]) = 9)"

_STANDARDISED_COLUMNS = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS {name}"
    for name in constants.MODEL_INPUTS
)

FEATURE_PROFILE_BY_CLASS = f"""
WITH cells AS (
    SELECT modulation_type, feature, if(isfinite(cell), cell, NULL) AS x
    FROM feature_rows UNPIVOT INCLUDE NULLS (cell FOR feature IN ({MODEL_INPUTS}))
    WHERE modulation_type IN ('BPSK', 'QPSK', '16-QAM')
)
SELECT modulation_type, feature, count(x) AS n_values, count(*) - count(x) AS n_missing,
    avg(x) AS mean_value, stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM cells GROUP BY ALL
"""

ASSEMBLE_FEATURES = f"""
WITH {_COMPLETE_ROWS_CTE}, labels AS (SELECT *, (row_number() OVER (ORDER BY scheme) - 1)::INTEGER AS label_idx FROM schemes)
SELECT row_id, [{MODEL_INPUTS}] AS features, modulation_type, label_idx, scheme_idx
FROM complete LEFT JOIN labels ON scheme = modulation_type
"""

NORMALIZE_FEATURES = f"WITH {_COMPLETE_ROWS_CTE} SELECT row_id, {_STANDARDISED_COLUMNS}, modulation_type FROM complete"
