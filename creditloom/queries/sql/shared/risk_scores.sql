SELECT sk_id_curr, target, score_name, score
FROM application_train UNPIVOT (score FOR score_name IN (ext_score_1, ext_score_2, ext_score_3))
WHERE NOT isnan(score)
