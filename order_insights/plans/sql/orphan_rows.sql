SELECT relacao, row_no, child_key FROM {{foreign_keys}} WHERE row_no IS NOT NULL AND NOT has_parent
