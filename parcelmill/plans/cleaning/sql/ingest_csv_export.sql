SELECT * EXCLUDE (line_id, file_name, line_no, line_kind)
FROM (${parsed_lines})
WHERE line_kind = 'record'
