SELECT unnest(['ext_score_1', 'ext_score_2', 'ext_score_3']) AS score_name
