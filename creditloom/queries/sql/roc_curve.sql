WITH steps AS (
    SELECT score_name, score AS threshold,
        count(*) FILTER (target = 0) AS repaid, count(*) FILTER (target = 1) AS defaults
    FROM ${risk_scores} GROUP BY ALL
), points AS (
    SELECT score_name, threshold, (sum(repaid) OVER down)::BIGINT AS false_positives,
        (sum(defaults) OVER down)::BIGINT AS true_positives
    FROM steps
    WINDOW down AS (PARTITION BY score_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER down = 1 OR repaid IS DISTINCT FROM lead(repaid) OVER down
        OR defaults IS DISTINCT FROM lead(defaults) OVER down
    UNION ALL
    SELECT score_name, max(threshold) + 1, 0, 0 FROM steps GROUP BY score_name
)
SELECT score_name, row_number() OVER (PARTITION BY score_name ORDER BY threshold DESC) AS point_no,
    threshold, false_positives, true_positives,
    false_positives / nullif(max(false_positives) OVER (PARTITION BY score_name), 0) AS fpr,
    true_positives / nullif(max(true_positives) OVER (PARTITION BY score_name), 0) AS tpr
FROM points
