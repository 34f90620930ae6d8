SELECT row_id, upload_id, applicant_no, probability, predicted,
    CASE predicted WHEN 0 THEN 'expected to repay' ELSE 'WARNING: expected to default' END
        AS verdict
FROM (
    SELECT row_id, upload_id,
        row_number() OVER (PARTITION BY upload_id ORDER BY row_id) AS applicant_no
    FROM scoring_uploads
) JOIN ${forest_probabilities} USING (row_id)
