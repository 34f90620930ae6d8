SELECT row_id, upload_id, feature, if(isnan(value), NULL, value) AS value
FROM scoring_uploads
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, upload_id, uploaded_at))))
