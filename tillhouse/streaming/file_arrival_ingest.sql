SELECT * EXCLUDE (record_no) FROM {exported_lines} WHERE starts_with(object_key, 'file-to-watch-')
