SELECT * FROM {typed_site_lines}
