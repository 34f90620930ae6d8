SELECT column_name, category, count(*) AS applicants,
    count(*) / (SELECT count(*) FROM application_test) AS share
FROM ${application_categories}
GROUP BY column_name, category
HAVING NOT bool_or(is_train)
