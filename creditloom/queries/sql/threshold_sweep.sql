WITH decisions AS (
    SELECT score_name, cut_percent::INT AS cut_percent, target, score > cut_percent / 100 AS flagged
    FROM ${score_names} LEFT JOIN ${risk_scores} USING (score_name),
        generate_series(0, 100) AS cuts(cut_percent)
)
SELECT score_name, cut_percent,
    count(*) FILTER (flagged AND target = 1) AS true_positives,
    count(*) FILTER (flagged AND target = 0) AS false_positives,
    count(*) FILTER (NOT flagged AND target = 1) AS false_negatives,
    count(*) FILTER (NOT flagged AND target = 0) AS true_negatives,
    100 * avg((flagged::INT <> target)::INT) AS error_percent,
    avg(flagged::INT) FILTER (target = 1) AS recall_share,
    avg(target) FILTER (flagged) AS precision_share
FROM decisions
GROUP BY ALL
