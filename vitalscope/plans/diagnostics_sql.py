"""SQL statements (DuckDB dialect) of the diagnostics that need no tail probability."""

from __future__ import annotations

from ..functions.items import VARIABLES
from .features_sql import MATRIX_CTE
from .scoring_sql import SCORED_CTE

_VARS = ", ".join(f'"{v}"' for v in VARIABLES)
_MCOLS = ", ".join(f'm."{v}"' for v in VARIABLES)

OOF_JOIN_SQL = f"""WITH {SCORED_CTE}, {MATRIX_CTE}
SELECT s.subject_id, s.hadm_id, s.y, s.fold, s.p, {_MCOLS}
FROM scored s JOIN matrix m USING (subject_id, hadm_id)"""

# Non-null values of labelled rows in long form, one row per (key, feature).
_LONG_CTE = f"""{MATRIX_CTE},
long AS (SELECT subject_id, label, feature, value
         FROM (UNPIVOT (SELECT subject_id, label, {_VARS} FROM matrix WHERE label IN (0, 1))
               ON {_VARS} INTO NAME feature VALUE value))"""


def _welch_t(source: str, by: str = "") -> str:
    """Welch t of label 1 against label 0 per ([by,] feature) over ``source``."""
    keys = f"{by}, feature" if by else "feature"
    return f"""SELECT {keys},
         CASE WHEN var_samp(value) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 1)
                 + var_samp(value) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 0) > 0
              THEN (avg(value) FILTER (WHERE label = 1) - avg(value) FILTER (WHERE label = 0))
                   / sqrt(var_samp(value) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 1)
                          + var_samp(value) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 0)) END AS t
  FROM {source} GROUP BY {keys}
  HAVING count(*) FILTER (WHERE label = 1) >= 2 AND count(*) FILTER (WHERE label = 0) >= 2"""


NORMALISED_IMPORTANCE_SQL = f"""WITH {_LONG_CTE},
tests AS ({_welch_t("long")}),
imp AS (SELECT feature, abs(t) AS importance,
               CASE WHEN (SELECT max(abs(t)) FROM tests) <> 0
                    THEN 100.0 * abs(t) / (SELECT max(abs(t)) FROM tests) END AS pct
        FROM tests)
SELECT feature, importance, pct, CAST(row_number() OVER (ORDER BY pct DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM imp"""

# Fold f holds subject_id mod 5 = f; each fold's importance comes from the other folds' rows.
_AVG_CTE = f"""{_LONG_CTE},
train AS (SELECT f.fold, l.* FROM long l CROSS JOIN range(5) f(fold) WHERE l.subject_id % 5 <> f.fold),
per_fold AS (SELECT fold, feature, abs(t) AS importance FROM ({_welch_t("train", "fold")}) WHERE t IS NOT NULL),
avg_imp AS (SELECT feature, avg(importance) AS mean_importance, count(importance) AS n_folds
            FROM per_fold GROUP BY feature)"""

AVG_IMPORTANCE_SQL = f"""WITH {_AVG_CTE}
SELECT feature, mean_importance, n_folds,
       CAST(row_number() OVER (ORDER BY mean_importance DESC, feature) AS INTEGER) AS rank
FROM avg_imp"""

SELECT_BY_IMPORTANCE_SQL = f"""WITH {_AVG_CTE},
r AS (SELECT feature, mean_importance, row_number() OVER (ORDER BY mean_importance, feature) AS r,
             count(*) OVER () AS n FROM avg_imp)
SELECT feature, mean_importance, NOT (mean_importance <= 0 AND r <= greatest(n - 5, 0)) AS kept FROM r"""
