FROM (${export_to_reports})
