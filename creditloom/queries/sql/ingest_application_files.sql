SELECT * EXCLUDE (exported_at) FROM ${good_lines}
