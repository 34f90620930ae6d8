WITH kept AS (
    SELECT feature, (row_number() OVER (ORDER BY importance DESC, feature))::INT AS feature_no
    FROM ${split_counts}
    WHERE importance >= 50 AND feature NOT IN (
        'name_education_type_university',
        'name_contract_type_creditlinemisc',
        'occupation_type_officeclerk'
    )
)
SELECT row_id, feature_no, feature, value AS feature_value
FROM ${upload_cells} JOIN kept USING (feature)
