SELECT target, count(*) AS applicants, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, target))::INT AS count_rank
FROM application_train
GROUP BY target
