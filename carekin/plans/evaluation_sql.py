"""DuckDB SQL equivalents of the exact (non-approximate) ``evaluation`` jobs."""

from carekin.plans.inputs_sql import build_statement, auc_cte

_PARSED_LINES_CTE = r"""
numbered AS (
    SELECT run_name, line_no, trim(line_text, ' ' || chr(9)) AS line,
           TRY_CAST(regexp_extract(line, '^\([01],([0-9]+([.][0-9]+)?([eE][-+]?[0-9]+)?)\)$', 1)
                    AS DOUBLE) AS number
    FROM prediction_line),
parsed AS (
    SELECT run_name, line_no,
           CASE WHEN number <= 1 THEN 'ok' WHEN line IN ('(0,NaN)', '(1,NaN)') THEN 'no_score'
                WHEN line = '' THEN 'blank' ELSE 'malformed' END AS status,
           if(status IN ('ok', 'no_score'), TRY_CAST(line[2] AS INT), NULL) AS label,
           if(status = 'ok', number, NULL) AS score
    FROM numbered)"""

_ROC_POINTS_CTE = """
points AS (
    SELECT DISTINCT run_name, dense_rank() OVER falling AS point_no, score AS threshold,
           count(*) FILTER (label = 1) OVER falling AS tp,
           count(*) FILTER (label = 0) OVER falling AS fp,
           count(*) FILTER (label = 1) OVER run AS positives,
           count(*) FILTER (label = 0) OVER run AS negatives
    FROM parsed WHERE status = 'ok'
    WINDOW run AS (PARTITION BY run_name),
           falling AS (PARTITION BY run_name ORDER BY score DESC))"""

PREDICTION_LINES_PARSE = build_statement(_PARSED_LINES_CTE, "SELECT * FROM parsed")

PREDICTION_FILE_ROC = build_statement(
    _PARSED_LINES_CTE,
    _ROC_POINTS_CTE,
    """SELECT run_name, point_no, threshold, tp AS true_positives, fp AS false_positives,
              tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
       FROM (FROM points UNION SELECT run_name, 0, NULL, 0, 0, positives, negatives FROM points)""",
)

PREDICTION_FILE_AUC = build_statement(
    _PARSED_LINES_CTE,
    auc_cte(
        "SELECT run_name, coalesce(label, 0) AS dead, score AS probability FROM parsed",
        "run_name",
    ),
    """SELECT run_name, dead_scored AS positives, scored - dead_scored AS negatives,
              unscored AS skipped, auc
       FROM quality""",
)

PREDICTION_OPERATING_POINT = build_statement(
    _PARSED_LINES_CTE,
    _ROC_POINTS_CTE,
    """precisions AS (
        SELECT l.run_name, avg(tp / (tp + fp)) AS average_precision
        FROM parsed l JOIN points p ON p.run_name = l.run_name AND threshold = score
        WHERE label = 1 GROUP BY ALL)""",
    """SELECT run_name, threshold, tp, fp, positives - tp AS fn, negatives - fp AS tn,
              average_precision
       FROM points JOIN precisions USING (run_name) WHERE negatives > 0
       QUALIFY row_number() OVER (PARTITION BY run_name
                   ORDER BY tp * negatives - fp * positives DESC, threshold DESC) = 1""",
)

PREDICTION_CALIBRATION = build_statement(
    _PARSED_LINES_CTE,
    """SELECT run_name,
              CAST(len([n FOR n IN range(1, 10) IF score >= n / 10]) AS INT) AS band,
              count(*) AS line_count, avg(score) AS mean_score, avg(label) AS observed_rate,
              avg((score - label) ** 2) AS brier
       FROM parsed WHERE status = 'ok' GROUP BY ALL""",
)
