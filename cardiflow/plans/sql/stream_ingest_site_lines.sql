SELECT DISTINCT * EXCLUDE (line_id, status) FROM {typed_site_lines} WHERE status = 'ok'
